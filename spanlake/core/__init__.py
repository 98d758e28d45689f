"""Domain-independent utilities: skew-safe joins and windows, scratch storage and concurrency."""
