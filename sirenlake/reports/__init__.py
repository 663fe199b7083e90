"""Read-only queries for a public-safety dashboard."""
