"""Reading the raw tables and writing the tables jobs produce."""
