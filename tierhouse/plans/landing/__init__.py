"""Jobs that ingest source tables into the landing layer."""
