"""Column expressions for timestamps, CSV parsing, coordinates and IP addresses."""
