"""Reading and writing: input layouts, delimited text, catalog tables, stored tables and scratch space."""
