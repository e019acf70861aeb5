"""Column expressions. They run no jobs and work alike on batch and streaming tables."""
