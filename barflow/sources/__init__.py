"""Readers and writers of the market-data tables and landing files."""
