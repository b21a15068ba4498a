"""Column-expression building blocks: payload validation and time arithmetic."""
