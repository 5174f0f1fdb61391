"""The staging, mart and report tables built from the three raw tables."""
