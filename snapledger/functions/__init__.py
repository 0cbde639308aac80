"""Column expressions for row hashing, strict parsing, CSV handling and address components."""
