"""Joins, ordered scans and grouping that stay parallel under heavy key skew."""
