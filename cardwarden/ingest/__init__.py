"""File ingestion: parsing, quarantine, the two fact tables and delivery checks."""
