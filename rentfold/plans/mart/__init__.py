"""The dimensional mart: loads, reconciliations, reports and exports."""
