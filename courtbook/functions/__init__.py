"""Column expressions shared by staging, marts and analyses, using only built-in Spark functions."""
