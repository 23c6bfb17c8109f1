"""Readers and writers for the project's tables."""
