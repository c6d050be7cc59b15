"""The five core jobs (CSV ingestion, reports and classification) and the job runner."""
