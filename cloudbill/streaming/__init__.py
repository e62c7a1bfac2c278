"""Structured Streaming versions of the running bill totals."""
