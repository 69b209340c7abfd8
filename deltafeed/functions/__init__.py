"""Column expressions shared by the operators: flags, id arrays, JSON and cursor literals."""
