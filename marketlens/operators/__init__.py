"""Operators over listing DataFrames: enrichment, per-source pipelines, batches, catalog."""
