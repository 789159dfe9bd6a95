"""Readers and writers: table folders, raw dumps, JSON Lines and the dump layout."""
