"""Data quality reports: missing values, malformed values, duplicates, schema drift and late arrivals."""
