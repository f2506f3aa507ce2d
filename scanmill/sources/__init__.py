"""Readers and writers: point-cloud files, JSON lines, topics and stored tables."""
