"""Client, card and terminal activity: extracts, exact summaries and approximate aggregates."""
