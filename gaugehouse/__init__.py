"""A PySpark weather-station warehouse: ingestion, history, daily facts, checks and forecasts."""
