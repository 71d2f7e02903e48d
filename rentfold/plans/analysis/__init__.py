"""Lease, maintenance and energy analyses that need row-level data rather than monthly aggregates."""
