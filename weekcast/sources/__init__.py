"""Readers and writers: declared-schema tables, delimited and text files, JDBC databases."""
