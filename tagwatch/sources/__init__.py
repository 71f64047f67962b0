"""Readers of the stored tables and landed files, and the first cleaning steps."""
