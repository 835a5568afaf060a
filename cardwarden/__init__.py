"""A Spark data warehouse for bank cards: daily loads, SCD2 histories and fraud reporting."""

__version__ = "0.1.0"
