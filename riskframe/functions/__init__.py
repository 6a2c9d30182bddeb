"""Column expressions shared by the operators: parsing, dates, buckets, labels, hashes."""
