"""Scalar Column functions: calendar attributes and report measures."""
