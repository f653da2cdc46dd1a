"""Built-in column expressions for the log formats (no Python UDFs)."""
