"""Approximate and model-based estimates: sketches, statistical adjustments and forecasts."""
