"""The research table of daily recommendations and its upstream tables."""
