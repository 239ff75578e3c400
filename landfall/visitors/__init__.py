"""Analyses of visitor demographics, destinations and trends over time."""
