"""Data I/O: declared schemas, raw tables, CSV deliveries and warehouse tables."""
