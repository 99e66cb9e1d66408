"""End-to-end jobs over the clinical tables."""
