"""Queries that validate prediction requests, and their reference SQL."""
