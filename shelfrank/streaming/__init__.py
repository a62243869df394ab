"""Structured Streaming jobs that keep the stores up to date.

Every job takes a streaming DataFrame and a checkpoint directory, ``progress``, and returns the running query.
Without a trigger ``interval`` it processes all available data and stops; with one, such as ``"1 minute"``, it keeps
running. Restarting with the same directory resumes from the checkpoint. Micro-batch processing is idempotent.
"""
