"""Readers: Parquet tables, landed JSON records and the paged quote API."""
