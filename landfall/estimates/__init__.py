"""Sketches, sampling and weighting for approximate analysis of large tables with known error."""
