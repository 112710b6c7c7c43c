"""Data sources and storage: paginated APIs, input tables and versioned tables."""
