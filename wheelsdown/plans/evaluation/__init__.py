"""Queries that evaluate saved models, and their reference SQL."""
