"""I/O for reading raw files and tables, publishing results and updating tables incrementally."""
