"""Data quality: declared data tests, failing-row reports and source audits."""
