"""Analytical reports for data consumers: climate, wind, and the station network."""
