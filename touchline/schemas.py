"""Schemas of the landed feeds, the JSON response bodies and the warehouse.

The warehouse tables have fixed schemas, merge keys, length limits and
foreign keys; the builders, the loaders and the integrity check all read
them from here so that the rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of every successful call body; ``errors`` is kept as JSON text
# because the feed sends either an empty array or an object of messages.
ENVELOPE_DDL = "errors string, response array<string>"

TEAM_ELEMENT_DDL = (
    "team struct<id bigint, name string, code string, country string, founded int, "
    "national boolean, logo string>, "
    "venue struct<id bigint, name string, address string, city string, capacity int, "
    "surface string, image string>"
)

SQUAD_ELEMENT_DDL = (
    "team struct<id bigint, name string, logo string>, "
    "players array<struct<id bigint, name string, age int, number int, position string, "
    "photo string>>"
)

DIM_TEAM = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("founded_year", T.IntegerType()),
    T.StructField("logo_url", T.StringType()),
])

DIM_VENUE = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
])

DIM_PLAYER = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("height_cm", T.IntegerType()),
    T.StructField("weight_kg", T.IntegerType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("season", T.StringType()),
    T.StructField("matchweek", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

FACT_MATCH = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("away_team_id", T.LongType()),
    T.StructField("competition", T.StringType()),
    T.StructField("home_goals", T.IntegerType()),
    T.StructField("away_goals", T.IntegerType()),
    T.StructField("result", T.StringType()),
    T.StructField("possession_pct", T.DecimalType(5, 2)),
    T.StructField("created_at", T.TimestampType()),
])

# The staged match fact carries the match date and status instead of the
# date key and the audit column.
STAGED_FACT_MATCH = T.StructType(
    [f for f in FACT_MATCH.fields if f.name not in ("date_id", "created_at")]
    + [T.StructField("full_date", T.DateType()), T.StructField("status", T.StringType())]
)

FACT_PLAYER_STAT = T.StructType([
    T.StructField("stat_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("minutes_played", T.IntegerType()),
    T.StructField("goals", T.IntegerType()),
    T.StructField("assists", T.IntegerType()),
    T.StructField("shots_total", T.IntegerType()),
    T.StructField("shots_on_target", T.IntegerType()),
    T.StructField("passes_total", T.IntegerType()),
    T.StructField("passes_accuracy", T.DecimalType(5, 2)),
    T.StructField("tackles", T.IntegerType()),
    T.StructField("yellow_cards", T.IntegerType()),
    T.StructField("red_cards", T.IntegerType()),
    T.StructField("rating", T.DecimalType(3, 1)),
])

FACT_GK_STAT = T.StructType([
    T.StructField("stat_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("minutes_played", T.IntegerType()),
    T.StructField("saves", T.IntegerType()),
    T.StructField("goals_conceded", T.IntegerType()),
    T.StructField("clean_sheet", T.BooleanType()),
])

WAREHOUSE = {
    "dim_team": DIM_TEAM,
    "dim_venue": DIM_VENUE,
    "dim_player": DIM_PLAYER,
    "dim_date": DIM_DATE,
    "fact_match": FACT_MATCH,
    "fact_player_stat": FACT_PLAYER_STAT,
    "fact_gk_stat": FACT_GK_STAT,
}

# Load order: parents before the tables that refer to them.
LOAD_ORDER = ("dim_team", "dim_venue", "dim_date", "dim_player",
              "fact_match", "fact_player_stat", "fact_gk_stat")

MERGE_KEYS = {
    "dim_team": ("team_id",),
    "dim_venue": ("venue_id",),
    "dim_player": ("player_id",),
    "dim_date": ("full_date",),
    "fact_match": ("match_id",),
    "fact_player_stat": ("match_id", "player_id"),
    "fact_gk_stat": ("match_id", "player_id"),
}

NOT_NULL = {
    "dim_team": ("team_name",),
    "dim_player": ("full_name",),
    "dim_date": ("full_date",),
}

# Character limits of the warehouse's VARCHAR columns.
LENGTH_LIMITS = {
    "dim_team": {"team_name": 100, "league": 100},
    "dim_venue": {"venue_name": 150, "city": 100},
    "dim_player": {"full_name": 150, "position": 50},
    "dim_date": {"season": 20, "day_of_week": 15},
    "fact_match": {"competition": 100},
}

# (child table, column, parent table, parent column)
FOREIGN_KEYS = (
    ("fact_match", "date_id", "dim_date", "date_id"),
    ("fact_match", "venue_id", "dim_venue", "venue_id"),
    ("fact_match", "home_team_id", "dim_team", "team_id"),
    ("fact_match", "away_team_id", "dim_team", "team_id"),
    ("fact_player_stat", "match_id", "fact_match", "match_id"),
    ("fact_player_stat", "player_id", "dim_player", "player_id"),
    ("fact_player_stat", "team_id", "dim_team", "team_id"),
    ("fact_gk_stat", "match_id", "fact_match", "match_id"),
    ("fact_gk_stat", "player_id", "dim_player", "player_id"),
    ("dim_player", "team_id", "dim_team", "team_id"),
)

# Columns an upsert overwrites for a key that is already stored.
UPDATE_COLUMNS = {
    name: tuple(f.name for f in schema.fields
                if f.name not in MERGE_KEYS[name] and f.name not in ("stat_id", "created_at"))
    for name, schema in WAREHOUSE.items()
}

# The statistics fields the jobs use. Reading the statistics table with this
# schema makes Parquet skip the wide leaves (names of teams, photo and logo
# URLs, flags), which nested pruning cannot do through the exploded arrays.
STAT_LINES_READ = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fixture_id", T.LongType()),
    T.StructField("stats", T.ArrayType(T.StructType([
        T.StructField("team", T.StructType([T.StructField("id", T.LongType())])),
        T.StructField("players", T.ArrayType(T.StructType([
            T.StructField("player", T.StructType([T.StructField("id", T.LongType()),
                                                  T.StructField("name", T.StringType())])),
            T.StructField("statistics", T.ArrayType(T.StructType([
                T.StructField("games", T.StructType([T.StructField("minutes", T.IntegerType()),
                                                     T.StructField("position", T.StringType()),
                                                     T.StructField("rating", T.StringType())])),
                T.StructField("goals", T.StructType([T.StructField("total", T.IntegerType()),
                                                     T.StructField("conceded", T.IntegerType()),
                                                     T.StructField("assists", T.IntegerType()),
                                                     T.StructField("saves", T.IntegerType())])),
                T.StructField("shots", T.StructType([T.StructField("total", T.IntegerType()),
                                                     T.StructField("on", T.IntegerType())])),
                T.StructField("passes", T.StructType([T.StructField("total", T.IntegerType()),
                                                      T.StructField("accuracy", T.StringType())])),
                T.StructField("tackles", T.StructType([T.StructField("total", T.IntegerType())])),
                T.StructField("cards", T.StructType([T.StructField("yellow", T.IntegerType()),
                                                     T.StructField("red", T.IntegerType())])),
            ]))),
        ]))),
    ]))),
])
