"""Analytical reports on the four topics the marts were built for.

These cover sources of draft value, predictors of Hall of Fame induction, coaching impact, and
trends in dynasties and league parity.
"""
