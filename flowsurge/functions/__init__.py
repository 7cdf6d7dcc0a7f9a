"""Column expressions: buckets, slots, unit conversions, address and name parsing."""
