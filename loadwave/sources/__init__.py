"""Readers and writers: typed readings tables, CSV exports, result tables."""
