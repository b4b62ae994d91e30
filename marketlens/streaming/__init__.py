"""Structured Streaming jobs over landed page files.

State lives in Spark's checkpointed state store and in tables written per micro-batch
under the job's folder: a micro-batch writes only its own batch folder (overwriting it on
replay), so a replayed batch changes nothing.
"""
