"""Naive reference implementations and comparison helpers for testing the library."""
