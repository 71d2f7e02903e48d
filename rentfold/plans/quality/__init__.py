"""Row validation, quarantine, and reports for diagnosing and repairing quarantined rows."""
