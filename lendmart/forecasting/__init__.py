"""Per-branch seasonal models for daily loan forecasting and anomaly detection."""
