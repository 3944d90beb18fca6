"""Readers for the catalog tables and the four feeds, batch and streaming."""
