"""DataFrame-to-DataFrame steps: ingestion, the latest-value join and reports."""
