"""Composed jobs: request plans, normalised quotes and monthly reports."""
