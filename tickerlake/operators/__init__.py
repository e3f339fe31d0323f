"""DataFrame-to-DataFrame steps: quarantine, curation, Silver batches and merge, marts, checks, ordering, replay, audits, maintenance."""
