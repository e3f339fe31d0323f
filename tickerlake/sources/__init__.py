"""Typed reads, Bronze landing and scans, the partitioned Silver store, catalog registration, seeds and sinks."""
