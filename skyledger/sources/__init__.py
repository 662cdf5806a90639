"""Readers and writers for landing files, CSV exports, registry extracts, stored tables and databases."""
