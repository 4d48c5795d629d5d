"""Model serving queries, and their reference SQL."""
