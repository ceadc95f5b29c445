"""Reports and table maintenance over the university tables."""
