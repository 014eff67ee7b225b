"""Iterative graph algorithms and end-to-end jobs over folders of tables."""
