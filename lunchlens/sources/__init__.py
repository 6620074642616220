"""Table schemas, readers, writers, history tables and JDBC extraction."""
