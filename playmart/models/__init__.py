"""Models trained on the event log: predictions, segments, recommendations and forecasts."""
