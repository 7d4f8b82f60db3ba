"""Data quality checks, load reconciliation and sensor fault detection."""
