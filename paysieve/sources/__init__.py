"""Readers and writers for tables, topics, dataset files and streaming sinks."""
