"""Predict flight arrival delays with Spark: prepare, train, evaluate, publish, score, monitor."""

__version__ = "0.1.0"
