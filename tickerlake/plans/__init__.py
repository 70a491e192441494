"""End-to-end batch jobs: ingestion, lake maintenance, daily updates and history publishing."""
