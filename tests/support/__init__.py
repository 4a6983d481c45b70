"""Shared test data builders, test doubles and comparison helpers."""
