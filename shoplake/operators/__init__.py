"""Reusable DataFrame operators: numbering, key lookups, typing, integrity
checks, sketches, pair counting and graph algorithms."""
