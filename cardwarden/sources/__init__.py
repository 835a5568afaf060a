"""Data sources and sinks: exports, the source database, the inbox and the warehouse."""
