"""Analyses of visitor arrivals by the climate of their country of residence."""
