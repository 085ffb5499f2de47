"""Readers and writers for landing files, Parquet snapshots and lake tables."""
