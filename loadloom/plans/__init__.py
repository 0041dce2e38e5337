"""Predefined queries that take a SparkSession and a raw input directory and return a DataFrame."""
