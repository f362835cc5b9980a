"""Incremental, restart-safe appends of newly built rows to existing outputs."""
