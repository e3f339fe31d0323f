"""tickerlake: a Spark-native lakehouse for daily stock prices and filing metadata.

Raw market and filing extracts land in date-partitioned Bronze folders, are
conformed, quarantined, deduplicated and upserted into keyed Silver tables, and
feed Gold marts that report security coverage by sector and region.  Every
step is a DataFrame transformation or a Spark write, so the same code runs on
a laptop and on a large cluster.

Sub-packages:

* ``functions`` - column expressions (ticker and CIK conforming, UTC times).
* ``sources``   - typed table reads, Bronze landing and scans, catalog and sinks.
* ``operators`` - DataFrame-to-DataFrame steps (quarantine, curation, upsert,
  marts, checks, replay planning, audits).
* ``plans``     - runnable jobs that wire operators to stored tables.
* ``streaming`` - incremental Bronze-to-Silver loading with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
