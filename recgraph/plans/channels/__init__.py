"""Channel time series analyses: growth, its relationship to recommendations, and label history."""
