"""Parsing, health metrics and retention for the stored load logs of all sites."""
