"""Column functions shared by the operators (JSON kinds, names, timestamps)."""
