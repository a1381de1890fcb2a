"""Column expressions: parsing, labels, keyed random draws and array math."""
