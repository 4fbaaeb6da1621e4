"""Analyses of the relationship between news sentiment and price returns."""
