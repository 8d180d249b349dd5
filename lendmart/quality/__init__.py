"""Data quality checks for excluded rows, join fan-out and stale marts."""
