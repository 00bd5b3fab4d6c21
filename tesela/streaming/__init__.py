"""Structured Streaming versions of the jobs whose inputs arrive as logs."""
