"""Reusable DataFrame operators: latest-row selection, first-wins dedup,
nested flattening, key merges, integrity checks and bounded look-back windows."""
