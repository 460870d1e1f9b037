"""Column-expression helpers: every one compiles to built-in Spark expressions."""
