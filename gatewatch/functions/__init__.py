"""Column expressions: text cleanup, IPv4 conversion and time labels."""
