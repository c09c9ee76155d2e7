"""Analytical reports that supplement the dashboard sheets."""
