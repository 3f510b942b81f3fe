"""I/O for input tables, vendor files, stored tables and databases."""
