"""Workflows built from the operators, and one job per named query.

Each job takes a SparkSession and the folder holding the stored tables and
returns a DataFrame.
"""
