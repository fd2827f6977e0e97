"""Every field of the landed JSON is listed, and changed ones stand out."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from touchline import jobs
from touchline.plans import drift

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _walk(value, path=""):
    inner = value.items() if isinstance(value, dict) else ((None, v) for v in value) if isinstance(value, list) else ()
    for key, v in inner:
        name = f"{path}[]" if key is None else f"{path}.{key}".lstrip(".") if not path else f"{path}.{key}"
        yield name, NAMES[type(v)]
        yield from _walk(v, name)


def _plain(elements):
    """The same list by a walk over parsed JSON."""
    found, total = defaultdict(lambda: (set(), set())), defaultdict(int)
    for row in elements:
        total[row.endpoint] += 1
        for path, kind in _walk(json.loads(row.element)):
            types, held = found[row.endpoint, path]
            types.add(kind)
            held.add((row.request_seq, row.position))
    return sorted((endpoint, path, ",".join(sorted(types)), min(held)[0], max(held)[0], len(held), len(held) / total[endpoint])
                  for (endpoint, path), (types, held) in found.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_to_a_walk(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert sorted(map(tuple, jobs.payload_drift(spark, folder).collect())) == _plain(jobs.unwrap_responses(spark, folder).collect())


def test_renamed_retyped_and_missing_fields(spark, tmp_path):
    """Made-up bodies: `founded` becomes text, `venue.city` is renamed, required members go missing."""
    bodies = [
        ("teams", [{"team": {"id": 1, "name": "A", "founded": 1900}, "venue": {"city": "X"}}]),
        ("teams", [{"team": {"id": 1, "name": None, "founded": "1900"}, "venue": {"town": "X"}}, {"team": {"id": 2}}, 7]),
        ("players/squads", [{"team": {"id": 1}, "players": [{"id": 5}, {"ID": 6}]}, {"team": {"id": 1}, "players": []}, {"players": None}]),
    ]
    rows = [(i, endpoint, json.dumps({"errors": [], "response": response})) for i, (endpoint, response) in enumerate(bodies)]
    rows.append((3, "teams", '{"response": [{"team": {"id": 1, "id": 2, "name": "twice"}}]}'))
    api = spark.createDataFrame(rows, "request_seq long, endpoint string, body string").selectExpr(
        "*", "200 AS status_code", "timestamp'2024-01-01' AS called_at", "'' AS params")

    def keep(df, purpose):
        path = str(tmp_path / f"{purpose}-{len(list(tmp_path.iterdir()))}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    elements, values = drift.json_values(api, keep)
    found = {(r.endpoint, r.path): r for r in drift.payload_drift(elements, values).collect()}
    assert found["teams", "team.founded"].types == "number,string"
    assert (found["teams", "venue.city"].last_call, found["teams", "venue.town"].first_call) == (0, 1)
    assert found["teams", "team.id"].elements == 4 and found["teams", "team.id"].share == 4 / 5
    missing = {(r.request_seq, r.position, r.missing) for r in drift.set_aside(elements, values).collect()}
    assert missing == {(1, 1, "team.name"), (1, 2, "team.id"), (1, 2, "team.name"), (2, 0, "players[].id"), (2, 2, "team.id")}
