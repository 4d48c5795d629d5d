"""Feature engineering queries, and their reference SQL."""
