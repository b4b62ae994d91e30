"""Composed jobs: the daily load, backfills, table management and reports."""
