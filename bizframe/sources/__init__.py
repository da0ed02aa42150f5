"""Reading and writing tables and delimited text."""
