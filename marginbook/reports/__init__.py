"""Finance reports. Fact-based reports accept a DataFrame, so they run on a stored or freshly built fact table."""
