"""Series, statistics and alignment operators over quotes and daily series."""
