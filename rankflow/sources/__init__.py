"""Readers and writers: declared-schema Parquet tables, CSV sign-up exports
and allocation files, and the append-only text log."""
