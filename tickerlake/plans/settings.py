"""Default run parameters of the registered jobs.

Every job takes its parameters as arguments; these are the values used when a
job is run over a table folder without overrides.  No job reads the clock:
the execution time is a parameter so reruns are reproducible.
"""

# Execution time of a daily run (UTC), the morning after the feed's last day.
EXECUTION_TIME = "2026-05-02T02:00:00Z"
# Execution time of jobs that close the day at midnight.
MIDNIGHT_RUN = "2026-05-02T00:00:00Z"
# A one-week ingestion window used by window-scoped jobs.
WINDOW_START = "2026-04-06"
WINDOW_END = "2026-04-12"
# Replay batch size in days when a request leaves it unset.
DEFAULT_BATCH_DAYS = 3
# Rows shown per quarantine reason in the sample sent to the upstream owner.
SAMPLE_PER_REASON = 10
# Tickers per extract request chunk.
REQUEST_CHUNK_SIZE = 5
# Staleness report: as-of date and allowed age in days.
STALE_AS_OF = "2026-03-11"
STALE_DAYS = 3
# Target rows per file when compacting Silver.
ROWS_PER_FILE = 1000
UPKEEP_ROWS_PER_FILE = 1_000_000
# As-of date of the quarantine backlog report (the run after the feed's last day).
BACKLOG_AS_OF = "2026-05-02"
# A volume over so many times its symbol's median is reported as a possible unit error.
VOLUME_FACTOR = 100
