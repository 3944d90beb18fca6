"""Column expressions shared by the operators: time parsing, text and number rules."""
