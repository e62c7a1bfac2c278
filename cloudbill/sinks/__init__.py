"""Sinks: exact-name file publication and appended run records."""
