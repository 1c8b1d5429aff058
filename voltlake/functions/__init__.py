"""Column expressions and percentiles shared by the operators."""
