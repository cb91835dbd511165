"""Readers and writers of the stored tables, with declared schemas."""
