"""The tables of all clubs hold those of each club built alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import star, warehouse
from touchline.sources.landed import load_landed


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_leaderboards_of_single_clubs(spark, folder):
    boards = jobs.all_clubs_warehouse(spark, folder).collect()
    clubs = sorted({row.club_id for row in boards})
    assert jobs.FOCUS_TEAM in clubs and len(clubs) > 10
    for club in (jobs.FOCUS_TEAM, clubs[-1]):
        alone = jobs.player_leaderboard(spark, folder, club).collect()
        assert sorted((tuple(row)[1:] for row in boards if row.club_id == club), key=str) == sorted(map(tuple, alone), key=str)


def test_tables_of_one_club(spark, folder, tmp_path):
    landed = load_landed(spark, folder)
    every = star.LazyStar(star.ClubInputs(landed.api, landed.fixtures, landed.stats)).tables()
    alone = star.build_star(landed.api, landed.fixtures, landed.stats, jobs.FOCUS_TEAM).tables()
    mine = {name: df.where(F.col("club_id") == jobs.FOCUS_TEAM) for name, df in every.items()}

    def written(tables, purpose):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / purpose / name))
        return {name: spark.read.parquet(str(tmp_path / purpose / name)) for name in tables}

    same = warehouse.compare_tables(written(alone, "alone"), written(mine, "mine")).collect()
    assert all(row.identical and row.rows_read for row in same)
