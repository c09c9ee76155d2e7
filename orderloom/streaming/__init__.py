"""Streaming jobs that consume the order topic.

Each job takes a session and a `Source`, runs according to the schedule, and returns its stored
output. When restarted on the same warehouse, it resumes from its checkpoint.
"""
