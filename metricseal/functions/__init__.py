"""Column-level helpers: periods, exact sums, gate arithmetic and formulas."""
