"""End-to-end jobs that validate input, write output and quarantine rejected rows."""
