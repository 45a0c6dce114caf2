"""Incremental maintenance of stored tables. All jobs in this package are idempotent."""
