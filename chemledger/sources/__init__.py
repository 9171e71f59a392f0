"""Table and file readers, and table writes with atomic commits."""
