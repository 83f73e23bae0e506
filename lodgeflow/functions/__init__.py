"""Column expressions and declared schemas shared by every layer."""
