"""Outputs: partitioned tables and workbook files."""
