"""Structured Streaming jobs for ingestion and alerting.

Transactions can arrive weeks late and must never be dropped, so no job sets an event-time
watermark. State that would grow unbounded is stored in warehouse tables instead, and each
micro-batch reads only the days it affects.
"""
