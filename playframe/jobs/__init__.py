"""Batch jobs that ingest, refresh, rebuild and publish tables."""
