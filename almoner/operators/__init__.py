"""DataFrame transformations for reports, data quality checks and table updates."""
