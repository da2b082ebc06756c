"""Typed reads and writes of the agency's tables and its API request log."""
