"""Column expressions shared by the builders and reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINISHED_STATUSES = ("FT", "AET", "PEN")
FINAL_STATUSES = ("FT", "AET", "PEN", "AWD")

# Outcome labels shown on the match dashboard: win, draw, loss.
RESULT_LABELS = {"W": "Menang", "D": "Seri", "L": "Kalah"}

# Squad position names and the one-letter codes of the statistics feed.
SQUAD_POSITION_CODES = {"Goalkeeper": "G", "Defender": "D", "Midfielder": "M", "Attacker": "F"}

# The league name every team row of the dimension is filed under.
DEFAULT_LEAGUE_NAME = "Premier League"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_date(kickoff_text: str | Column) -> Column:
    """The match date as printed in the local kick-off text: its first ten
    characters, with no time-zone conversion."""
    return F.substring(col_or(kickoff_text), 1, 10).try_cast("date")


def date_key(d: str | Column) -> Column:
    """Integer yyyymmdd key of a date."""
    d = col_or(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(d: str | Column) -> Column:
    return F.date_format(col_or(d), "EEEE")


def matchweek(round_text: str | Column) -> Column:
    """The integer after the last '-' of a round name (the whole text when
    it has none), trimmed; NULL when that is not an integer."""
    return F.trim(F.substring_index(col_or(round_text), "-", -1)).try_cast("int")


def outcome(goals_for: str | Column, goals_against: str | Column) -> Column:
    """W, D or L from one side's view; NULL when either score is NULL."""
    gf, ga = col_or(goals_for), col_or(goals_against)
    return (F.when(gf > ga, F.lit("W"))
            .when(gf < ga, F.lit("L"))
            .when(gf == ga, F.lit("D")))


def side_goals(is_home: Column, home_goals: str | Column, away_goals: str | Column):
    """Goals for and against seen from the side that ``is_home`` picks."""
    hg, ag = col_or(home_goals), col_or(away_goals)
    return (F.when(is_home, hg).otherwise(ag), F.when(is_home, ag).otherwise(hg))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col_or(c), F.lit(0))


def is_goalkeeper(position: str | Column) -> Column:
    """G in either case is a goalkeeper; anything else, NULL included, is not."""
    return F.upper(F.coalesce(col_or(position), F.lit(""))) == F.lit("G")


def position_code(position: str | Column) -> Column:
    """Position code trimmed and upper-cased, NULL kept."""
    return F.upper(F.trim(col_or(position)))


def clean_sheet(conceded: str | Column, minutes: str | Column) -> Column:
    """Nothing conceded and some minutes played; NULLs count as 0."""
    return (zero_if_null(conceded) == 0) & (zero_if_null(minutes) > 0)


def result_label(result: str | Column, labels: dict[str, str] | None = None) -> Column:
    labels = labels or RESULT_LABELS
    pairs = [F.lit(x) for kv in labels.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), col_or(result))


def score_label(home_goals: str | Column, away_goals: str | Column) -> Column:
    """'home - away' with plain integers and '-' for a missing side."""
    def side(c):
        return F.coalesce(col_or(c).cast("bigint").cast("string"), F.lit("-"))
    return F.concat_ws(" - ", side(home_goals), side(away_goals))


def decimal_mean(values: str | Column, scale: int = 2, precision: int = 5) -> Column:
    """Exact decimal mean of non-NULL values rounded half up; NULL if none.

    ``sum / count`` keeps full precision, where ``avg`` would round its
    intermediate result first."""
    v = col_or(values)
    return F.round(F.try_divide(F.sum(v), F.count(v)), scale).cast(f"decimal({precision},{scale})")


def percentage(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100 as a double, 0 when whole is 0."""
    return F.coalesce(F.try_divide(col_or(part).cast("double"), col_or(whole)) * 100, F.lit(0.0))


def json_nonempty(json_text: str | Column) -> Column:
    """True when the JSON text is a non-empty array or object."""
    j = col_or(json_text)
    return F.coalesce(F.json_array_length(j) > 0, F.size(F.json_object_keys(j)) > 0, F.lit(False))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_or(ts)) / 86400).cast("int"))


def utc_date_of_epoch(seconds: str | Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(col_or(seconds) / 86400).cast("int"))


def utc_week_start(ts: str | Column) -> Column:
    """The instant of Monday 00:00 UTC of the week holding ``ts``, whatever
    the session time zone (day 0 of the epoch was a Thursday)."""
    days = F.floor(F.unix_seconds(col_or(ts)) / 86400)
    monday = days - F.pmod(days + 3, F.lit(7))
    return F.timestamp_seconds(monday * 86400)
