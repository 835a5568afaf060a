"""Test utilities: synthetic data, result comparison and naive reference implementations."""
