"""Bronze layer: ingest source data into raw tables without cleaning or filtering."""
