"""Read the raw source tables, and store and publish results."""
