"""End-to-end jobs, one module per business domain."""
