"""Data quality and audits."""
