"""Analyses of the temperature history, by country, grid cell and station."""
