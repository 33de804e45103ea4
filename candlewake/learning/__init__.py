"""Models fitted on stored bars: forecasts, market betas, symbol clusters and anomaly scores."""
