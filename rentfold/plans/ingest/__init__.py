"""Validate delivered CSV files, parse them into string rows and record them in a manifest."""
