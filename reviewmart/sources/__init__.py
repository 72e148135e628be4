"""Readers and writers for the raw export, category files, the cache and incremental batch tables."""
