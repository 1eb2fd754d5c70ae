"""Column expressions for numeric and string conversions, date parts and warehouse flags."""
