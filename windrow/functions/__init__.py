"""Column expressions and small numpy helpers that run inside Spark tasks."""
