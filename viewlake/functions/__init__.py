"""Column-level helpers: hashing, seeded draws, UTC time arithmetic, sketches."""
