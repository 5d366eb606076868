"""Idempotent end-to-end jobs that ingest deliveries and maintain warehouse tables."""
