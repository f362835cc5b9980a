"""Readers for landed tables and uploads, and sinks."""
