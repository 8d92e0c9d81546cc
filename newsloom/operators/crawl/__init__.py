"""Operators that extract links and article records from captured pages."""
