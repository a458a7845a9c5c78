"""Incremental rollups over tables that arrive as streams."""
