"""Structured Streaming jobs that keep tables up to date as loans and balances arrive.

Spark replays interrupted micro-batches, and every sink in this package is idempotent, so a stream
can be stopped at any time and restarted from the same directory.
"""
