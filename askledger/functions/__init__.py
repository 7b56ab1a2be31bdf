"""Column expressions shared by the operators: JSON values, UTC times, ratios and text."""
