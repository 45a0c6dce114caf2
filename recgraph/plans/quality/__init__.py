"""Data quality audits: defects in the raw tables, and dropped or missing data in the export."""
