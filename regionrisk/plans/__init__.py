"""Flood domain logic: column names, thresholds, table definitions and the jobs that publish the tables."""
