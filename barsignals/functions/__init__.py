"""Column expressions. Nothing in this package reads, shuffles or writes."""
