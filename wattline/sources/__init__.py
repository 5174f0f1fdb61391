"""Readers for delivered data and writers for output tables."""
