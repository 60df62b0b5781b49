"""End-to-end jobs composed from the operators: ingest, forecast and trend cycles."""
