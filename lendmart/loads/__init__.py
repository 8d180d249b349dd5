"""Idempotent table load jobs. Each is safe to rerun after an interruption or failure."""
