"""Queries on incoming CSV files, and their reference SQL."""
