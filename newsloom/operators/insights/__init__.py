"""Derive facts, trends, graphs and search results from annotated articles."""
