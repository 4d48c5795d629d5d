"""Queries on tracked training runs, and their reference SQL."""
