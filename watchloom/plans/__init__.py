"""Scheduler entry points that refresh multiple tables in dependency order."""
