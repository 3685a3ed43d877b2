"""Whole jobs: the quality questions and the ingestion pipelines."""
