"""Row-level rules as native Spark expressions, for both batch and streaming DataFrames."""
