"""Column-expression builders shared by the operators; all run inside Spark's codegen
except the name key, which needs Unicode normalization and runs as an Arrow-batched UDF."""
