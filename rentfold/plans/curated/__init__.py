"""Build, refresh, backfill and publish the curated table of KPIs per property and month."""
