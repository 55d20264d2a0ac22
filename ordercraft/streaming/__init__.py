"""Incremental ingestion and running figures over arriving feed files."""
