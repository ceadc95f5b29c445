"""Reading, loading, restoring and incrementally growing the university tables."""
