"""Incremental jobs over payloads read as a stream."""
