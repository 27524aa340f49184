"""Structured Streaming jobs over file streams, with per-batch idempotent
writes so a resumed query neither loses nor repeats input."""
