"""Behavioral baselines per card, person or hour, learned from historical operations."""
