"""Readers and writers for files, databases, manual downloads and job output tables."""
