"""Reusable DataFrame operators: positions within groups, seeded draws,
latest row per key, first k per group, keyed maps, size-checked joins and
element extraction from pages."""
