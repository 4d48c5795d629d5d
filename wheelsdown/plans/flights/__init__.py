"""Queries on raw flights, and their reference SQL."""
