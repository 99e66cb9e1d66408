"""Table schemas, readers and connectors."""
