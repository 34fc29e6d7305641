"""Readers and writers for the stored tables and the text formats."""
