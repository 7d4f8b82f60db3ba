"""Three-day forecasts from a ten-day training window, and tools to evaluate them."""
