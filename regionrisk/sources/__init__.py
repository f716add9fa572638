"""Readers, API connectors and table writers."""
