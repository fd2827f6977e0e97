"""touchline: a Spark-native football statistics warehouse.

Landed API calls, fixture snapshots and per-match player statistics are
flattened into a star schema, merged into a warehouse with repeatable
upserts and integrity checks, and turned into team, match and player
reports, all as DataFrame and Spark SQL plans.
"""

__version__ = "0.1.0"
