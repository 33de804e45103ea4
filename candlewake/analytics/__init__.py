"""Read-only analytics on stored bars, feed data, signals and simulated trades."""
