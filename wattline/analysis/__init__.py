"""Analyses of renewable coverage, prices and generation mix trends."""
