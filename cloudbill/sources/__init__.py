"""Readers for the ledgers, the region map, the worklist, run records and stored bills."""
