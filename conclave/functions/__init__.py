"""Column expressions and formulas for distances, kernels and random sampling."""
