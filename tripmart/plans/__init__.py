"""Whole jobs: the monthly build, the incremental month load, report export and per-report runs."""
