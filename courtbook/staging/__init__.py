"""Staging: filter raw rows to the covered league, standardise column names and correct ids."""
