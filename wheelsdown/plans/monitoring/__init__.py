"""Queries that monitor the scoring service, and their reference SQL."""
