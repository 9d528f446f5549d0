"""Data-quality checks on the warehouse and on landed input that has not been loaded yet."""
