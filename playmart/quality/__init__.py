"""Star schema audits and data quality reports for fixing the event log and song catalog."""
