"""Table schemas and constraints shared by readers, writers and integrity checks."""
