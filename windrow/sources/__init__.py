"""Readers and writers for tables, text directories, versioned outputs, batches, statistics and models."""
