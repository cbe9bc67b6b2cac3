"""Readers and writers for the topic and the stored tables."""
