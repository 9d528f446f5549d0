"""Retail price and availability analytics on Apache Spark."""
