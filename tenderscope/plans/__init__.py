"""End-to-end jobs: loading both sources, staging, the indicator run and the report."""
