"""Incremental table updates that write only the data changed by each batch."""
