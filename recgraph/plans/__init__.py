"""Batch jobs, grouped by subject area.

Each module contains DataFrame transforms and jobs that take a SparkSession and the path to the raw
tables. Jobs that write tables also take an ``output`` directory.
"""
