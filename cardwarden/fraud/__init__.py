"""Fraud reporting: the three detection rules, report maintenance and investigation queries."""
