"""Column expressions shared by the operators: message grammar, time text, geometry text."""
