"""Synthetic test data and independent reference implementations of the jobs."""
