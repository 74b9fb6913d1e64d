"""Reusable DataFrame transformations for reports, analyses and streaming jobs."""
