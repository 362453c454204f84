"""Reading the archive and the landing table, and writing to the landing table."""
