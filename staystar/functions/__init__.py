"""Column expressions for parsing raw text and computing exact measures."""
