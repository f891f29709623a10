"""Structured Streaming jobs.

No job uses a watermark, because a newly watched channel backfills years of history that must not be
dropped. Each job checkpoints alongside its output and produces the same result regardless of
micro-batch boundaries, input order, restarts or replays.
"""
