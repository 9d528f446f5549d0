"""Batch jobs that build the catalog and set up, load, maintain and export the warehouse."""
