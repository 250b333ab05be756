"""Readers and writers: operational sources, the dated lake and the warehouse."""
