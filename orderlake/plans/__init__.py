"""Whole jobs and the named queries: each reads an input folder and returns a DataFrame."""
