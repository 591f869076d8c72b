"""Column expressions shared by the operators: text-to-type conversions and number formatting."""
