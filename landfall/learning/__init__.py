"""Imputation, forecasting and clustering models.

Every model is trained on counts of distinct feature combinations. This pre-aggregation takes one
pass over the entries and gives the same fit as training on individual rows. The optimizer then
iterates over a table whose size depends on feature cardinality rather than entry volume.
"""
