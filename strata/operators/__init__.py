"""DataFrame -> DataFrame operators of the ingestion, quality, reconciliation and drift jobs."""
