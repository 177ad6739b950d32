"""Incremental and streaming loads of order headers and lines."""
