"""Warehouse-wide jobs and the job registry."""
