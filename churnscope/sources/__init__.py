"""Table readers, declared schemas and the delivered-line parser."""
