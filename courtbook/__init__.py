"""Courtbook: a Spark warehouse of professional basketball history.

Raw records are staged, aggregated into four marts (coaches, players, drafts, playoffs), tested,
audited and analysed. Every job is a function that takes a Spark session and the raw table directory.
"""

__version__ = "0.1.0"
