"""Analyses of recommendation flows, exposure and stability over time."""
