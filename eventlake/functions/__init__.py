"""Column expressions used across the cleaning, model and report code."""
