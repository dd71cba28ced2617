"""Column expressions shared by the operators: text rules, vector helpers and run-name decoding."""
