"""Restartable end-to-end jobs that read inputs and write tables."""
