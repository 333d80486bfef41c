"""Data quality for the feeds: validation, profiling, audits of lossy steps, source reconciliation and repairs."""
