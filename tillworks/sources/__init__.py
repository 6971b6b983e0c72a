"""Readers and writers for declared tables, uploaded files, malformed files and job outputs."""
