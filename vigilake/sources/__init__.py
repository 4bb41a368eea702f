"""Readers and writers for source extracts, JSON files, CSV and atomically committed tables."""
