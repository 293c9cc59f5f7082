"""Column expressions and helpers: parsing, exact statistics and distributed ordinals."""
