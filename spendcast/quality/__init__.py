"""Data quality reports for site events, feature records and cross-source coverage."""
