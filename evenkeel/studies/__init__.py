"""End-to-end jobs, from raw input to published tables."""
