"""Column -> Column expressions used by the parsers, features and exports."""
