"""I/O for input tables, landed responses, CSV, versioned tables and scratch storage."""
