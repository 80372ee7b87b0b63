"""Data quality audits of the fact table and its sources: missing data, join fan-out and silent zero pricing."""
