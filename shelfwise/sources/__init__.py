"""I/O for input tables, delimited files, job outputs and scratch space."""
