"""Column expressions (built-in Spark functions) and the per-row HTML
tokenizer used inside a pandas UDF."""
