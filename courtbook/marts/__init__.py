"""Data marts for coach performance, player accolades, draft performance and playoff trends.

Marts do not deduplicate source rows. Duplicate biographies, team seasons or inductions produce
duplicate mart rows, which the data tests report. Analyses use the one-row-per-entity DataFrames
defined alongside each mart.
"""
