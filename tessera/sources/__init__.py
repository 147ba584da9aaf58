"""Readers and writers: declared-schema tables, text lines, JSON, LIBSVM, rank text."""
