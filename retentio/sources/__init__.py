"""Readers, profilers, ingest and writers for the raw and mart tables."""
