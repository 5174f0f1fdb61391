"""Ingest fetched JSON chunks into the data lake and load the raw tables from it."""
