"""Approximate jobs with bounded error, for when the exact jobs are too expensive."""
