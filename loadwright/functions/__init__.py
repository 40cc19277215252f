"""Column expressions: lenient casts and calendar attributes."""
