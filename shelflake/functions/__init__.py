"""Column expressions. Each returns a native ``Column`` that runs inside Spark's code generation."""
