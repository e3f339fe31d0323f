"""Incremental loading with Structured Streaming."""

from tickerlake.streaming.incremental import incremental_silver_filings, incremental_silver_market

__all__ = ["incremental_silver_filings", "incremental_silver_market"]
