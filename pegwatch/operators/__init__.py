"""DataFrame -> DataFrame operators: ingest, health, rolling z-scores, reports."""
