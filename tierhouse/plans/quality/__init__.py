"""Data quality and profiling jobs that run before tables are joined."""
