"""Identity resolution: duplicate client records, shared documents and blacklist proximity."""
