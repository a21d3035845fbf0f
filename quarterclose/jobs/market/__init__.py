"""Trends and comparisons across operators, built on the statement history."""
