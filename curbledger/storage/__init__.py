"""Storage layer: shared scratch space, catalog tables, merge tables and the warehouse."""
