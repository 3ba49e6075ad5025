"""Traffic and budget planning: forecasts from publisher profiles and spend allocation."""
