"""Structured Streaming jobs over the rental and payment feeds.

Progress lives in a checkpoint location, so a stopped job resumes from the
last committed batch; every sink write is idempotent per batch, so a batch
replayed after a failure changes nothing.
"""
