"""Data quality checks for dropped rows, duplicates and exposed PII."""
