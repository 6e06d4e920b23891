"""Readers for JSON deliveries and for the Parquet archive of past deliveries."""
