"""Readers and writers: archived tables, raw stream records, dump files and alert sinks."""
