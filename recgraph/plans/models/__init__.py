"""Model training. Each predictive model records its holdout score alongside a naive baseline."""
