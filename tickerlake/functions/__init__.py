"""Column expressions shared by every job."""

from tickerlake.functions.text import conform_cik, conform_cik_or_null, conform_ticker, strip_ws
from tickerlake.functions.times import partition_label, render_utc, utc_date, utc_instant, utc_text

__all__ = [
    "conform_cik", "conform_cik_or_null", "conform_ticker", "strip_ws",
    "partition_label", "render_utc", "utc_date", "utc_instant", "utc_text",
]
