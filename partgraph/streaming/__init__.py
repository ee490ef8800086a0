"""Incremental and streaming forms of the search-log jobs."""
