"""Queries on the service logs, and their reference SQL."""
