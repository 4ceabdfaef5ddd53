"""Inputs: table readers, landing checks and the per-layout quote extractors."""
