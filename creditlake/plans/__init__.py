"""Runnable jobs: read the feeds from a folder, run operators, write or return tables."""
