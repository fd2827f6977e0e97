"""A small hand-built feed for one focus team (team 1), in the shape of the
landed tables. Every name, id and number here is made up for the tests.

Team 1's profile is Harbour FC (founded 1905) at venue 10, Harbour Park,
capacity 40000. Its squad lists 11 Ada (Attacker), 12 Bo and 13 Cy
(Goalkeepers). Four fixtures arrive in one fixtures call, in this order:

* 101: 2024-08-18T23:30:00-05:00, round 1, 1 v 2, 2-0, venue 10, FT
* 102: 2024-08-25, round 2, 3 v 1, 3-1, venue 30, FT
* 103: 2024-09-01, Quarter-finals, 2 v 1, 1-1, no venue, 2H (live)
* 104: 2025-08-16, 2025 round 1, 1 v 3, no score, venue 10, NS

Statistics arrive for 102 and then 101; player 14 (Dee) is not in the
squad, player 15 (Fay) has an empty statistics list, and Bo's position in
101 is a lower-case 'g'.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.landed import Landed

API_DDL = ("request_seq bigint, called_at timestamp, endpoint string, params string, attempt int, "
           "status_code int, quota_left int, body string")
FIXTURE_DDL = (
    "request_seq bigint, position int, fetched_at timestamp, "
    "fixture struct<id:bigint,referee:string,timezone:string,date:string,timestamp:bigint,"
    "venue:struct<id:bigint,name:string,city:string>,status:struct<long:string,short:string,elapsed:int>>, "
    "league struct<id:bigint,name:string,country:string,season:int,round:string>, "
    "teams struct<home:struct<id:bigint,name:string,logo:string,winner:boolean>,"
    "away:struct<id:bigint,name:string,logo:string,winner:boolean>>, "
    "goals struct<home:int,away:int>, score struct<halftime:struct<home:int,away:int>>")
STATS_DDL = (
    "request_seq bigint, fetched_at timestamp, fixture_id bigint, "
    "stats array<struct<team:struct<id:bigint,name:string,logo:string>,"
    "players:array<struct<player:struct<id:bigint,name:string,photo:string>,"
    "statistics:array<struct<games:struct<minutes:int,number:int,position:string,rating:string,"
    "captain:boolean,substitute:boolean>,goals:struct<total:int,conceded:int,assists:int,saves:int>,"
    "shots:struct<total:int,on:int>,passes:struct<total:int,key:int,accuracy:string>,"
    "tackles:struct<total:int>,cards:struct<yellow:int,red:int>>>>>>>")

FOCUS = 1
LEAGUE = 1
CALLED = dt.datetime(2024, 9, 2, 6, 0)

TEAM_NAMES = {1: "Harbour FC", 2: "Two Town", 3: "Three City"}
VENUES = {10: ("Harbour Park", "Port"), 30: ("Hill Ground", "Hill")}


def team_body(founded=1905) -> str:
    return json.dumps({"get": "teams", "errors": [], "results": 1, "response": [{
        "team": {"id": 1, "name": "Harbour FC", "code": "HAR", "country": "X", "founded": founded,
                 "national": False, "logo": "logo/1.png"},
        "venue": {"id": 10, "name": "Harbour Park", "address": None, "city": "Port", "capacity": 40000,
                  "surface": "grass", "image": None}}]}, ensure_ascii=False)


def squad_body(names=("Ada", "Bo", "Cy")) -> str:
    players = [{"id": 11, "name": names[0], "age": 20, "number": 9, "position": "Attacker", "photo": None},
               {"id": 12, "name": names[1], "age": 30, "number": 1, "position": "Goalkeeper", "photo": None},
               {"id": 13, "name": names[2], "age": 25, "number": 13, "position": "Goalkeeper", "photo": None}]
    return json.dumps({"get": "players/squads", "errors": [], "results": 1,
                       "response": [{"team": {"id": 1, "name": "Harbour FC", "logo": "logo/1.png"},
                                     "players": players}]}, ensure_ascii=False)


def api_rows(with_profile=True, squad_names=("Ada", "Bo", "Cy")):
    rows = []
    if with_profile:
        rows.append((1, CALLED, "teams", "id=1", 1, 200, 100, team_body()))
    rows.append((2, CALLED, "players/squads", "team=1", 1, 200, 99, squad_body(squad_names)))
    return rows


def _team(i):
    return (i, TEAM_NAMES[i], f"logo/{i}.png", None)


def fixture_row(pos, fid, date, season, rnd, home, away, hg, ag, venue, status, seq=3, fetched=CALLED):
    v = None if venue is None else (venue, *VENUES.get(venue, (f"Venue {venue}", "Town")))
    epoch = int(dt.datetime.fromisoformat(date).timestamp())
    return (seq, pos, fetched,
            (fid, "Ref", "UTC", date, epoch, v, (status, status, None)),
            (LEAGUE, "League 1", "X", season, rnd),
            (_team(home), _team(away)), (hg, ag), ((None, None),))


def fixture_rows(overrides: dict | None = None):
    spec = [
        (0, 101, "2024-08-18T23:30:00-05:00", 2024, "Regular Season - 1", 1, 2, 2, 0, 10, "FT"),
        (1, 102, "2024-08-25T15:00:00+00:00", 2024, "Regular Season - 2", 3, 1, 3, 1, 30, "FT"),
        (2, 103, "2024-09-01T15:00:00+00:00", 2024, "Quarter-finals", 2, 1, 1, 1, None, "2H"),
        (3, 104, "2025-08-16T15:00:00+00:00", 2025, "Regular Season - 1", 1, 3, None, None, 10, "NS"),
    ]
    out = []
    for s in spec:
        s = list(s)
        for index, value in (overrides or {}).get(s[1], {}).items():
            s[index] = value
        out.append(fixture_row(*s))
    return out


def stat(minutes=None, position=None, rating=None, goals=None, assists=None, saves=None, conceded=None):
    return ((minutes, None, position, rating, False, False), (goals, conceded, assists, saves),
            (None, None), (None, None, None), (None,), (None, None))


def line(pid, name, *stats):
    return ((pid, name, None), list(stats))


def stats_rows(bo_conceded_101=None):
    m102 = [((1, "Harbour FC", None), [
                line(11, "Ada", stat(90, "F", "6.9", goals=1)),
                line(12, "Bo", stat(90, "G", "6.1", saves=2, conceded=3)),
                line(14, "Dee", stat())]),
            ((3, "Three City", None), [line(31, "Eli", stat(90, "F", "9.0", goals=3))])]
    m101 = [((1, "Harbour FC", None), [
                line(11, "Ada", stat(80, "F", "7.25", goals=2)),
                line(12, "Bo", stat(90, "g", "7.0", saves=4, conceded=bo_conceded_101)),
                line(13, "Cy", stat(position="G")),
                line(14, "Dee", stat(10, "M", "6.5", assists=1)),
                line(15, "Fay")])]
    return [(4, CALLED, 102, m102), (5, CALLED, 101, m101)]


def landed(spark: SparkSession, api=None, fixtures=None, stats=None) -> Landed:
    def frame(rows, ddl) -> DataFrame:
        return spark.createDataFrame(rows, ddl)
    return Landed(api=frame(api_rows() if api is None else api, API_DDL),
                  fixtures=frame(fixture_rows() if fixtures is None else fixtures, FIXTURE_DDL),
                  stats=frame(stats_rows() if stats is None else stats, STATS_DDL))
