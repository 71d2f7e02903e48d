"""Structured Streaming jobs.

Results do not depend on row order, batch boundaries or restarts. No job uses a watermark, because late-arriving rows
must always be processed.
"""
