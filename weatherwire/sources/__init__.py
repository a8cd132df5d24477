"""Readers and writers at the edges: tables, topics, landing folders and HTTP feeds."""
