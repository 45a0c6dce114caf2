"""Individual export steps exposed as standalone jobs.

Use them to debug unexpected values, or to run one enrichment without the cost of the full export.
"""
