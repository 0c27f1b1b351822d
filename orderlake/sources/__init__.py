"""Scans of the raw inputs and stored tables, and writers of job output."""
