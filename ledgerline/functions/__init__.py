"""Column expressions shared by the operators: exact money arithmetic, date
and number parsing of extract text, and text decoding."""
