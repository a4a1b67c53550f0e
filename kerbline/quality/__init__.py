"""Data quality checks, audits and repairs for the data used in reports."""
