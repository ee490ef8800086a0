"""Readers and writers of the datasets: Parquet tables and tab-separated text."""
