"""Column expressions that use only Spark built-in functions and work on both batch and streaming DataFrames."""
