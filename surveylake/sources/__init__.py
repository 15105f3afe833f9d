"""Readers and writers: the survey tables, wave exports and stored layers."""
