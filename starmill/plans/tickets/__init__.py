"""Ingestion, cleaning and data quality auditing of the ticket feed."""
