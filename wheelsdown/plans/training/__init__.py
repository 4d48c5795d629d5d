"""Queries that fit and publish models, and their reference SQL."""
