"""Table sources: declared schemas, deduplicating readers and the validating loader."""
