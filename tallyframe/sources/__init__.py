"""Declared schemas, table readers and restartable stage storage."""
