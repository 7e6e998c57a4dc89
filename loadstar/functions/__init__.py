"""Column expressions: value conversion, statement rules and error rules."""
