"""Readers for the shop's exports, landed review files and the order topic."""
