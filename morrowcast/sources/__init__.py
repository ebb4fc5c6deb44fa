"""Readers and writers for tables, uploads and model directories on any file system that Spark supports."""
