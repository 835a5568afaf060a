"""SCD Type 2 histories of clients, accounts, cards and terminals: merges, audits and views."""
