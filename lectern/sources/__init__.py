"""Readers and writers: feed tables, text files, JDBC and versioned tables."""
