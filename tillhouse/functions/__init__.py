"""Column expressions for date parts, monetary arithmetic and parsing raw text formats."""
