"""Reading the library tables and writing results."""
