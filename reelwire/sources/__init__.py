"""Readers and writers: input tables, ZIP archives, delimited text, HTTP and output tables."""
