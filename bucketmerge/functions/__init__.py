"""Column expressions: seeded generators, bucket ids and text rules."""
