"""Readers for tables, match documents, scorer exports and images, and storage for results."""
