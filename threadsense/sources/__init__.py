"""Declared schemas, table readers, stage tables, CSV reports and feed parsing."""
