"""Column expressions and the calendar generator."""
