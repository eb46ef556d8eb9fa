"""Player strengths against a plain Newton solution of the same likelihood."""

import json
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from gamelens.operators import events, strengths
from gamelens.sources.tables import read_raw_events
from helpers import raw_log


def newton(results):
    """Log strengths from a Counter of (winner, loser)."""
    names = sorted({name for pair in results for name in pair})
    place = {name: k for k, name in enumerate(names)}
    won = np.zeros((len(names), len(names)))
    for (winner, loser), times in results.items():
        won[place[winner], place[loser]] = times
    games, level = won + won.T, np.zeros(len(names))
    for _ in range(100):
        chance = 1 / (1 + np.exp(level[None, :] - level[:, None]))
        slope = won.sum(1) - (games * chance).sum(1) - level
        bend = games * chance * (1 - chance)
        level = level + np.linalg.solve(np.diag(bend.sum(1) + 1) - bend, slope) * min(1, 2 / max(abs(slope).max(), 1e-9) ** 0.5)
    return dict(zip(names, level, strict=True))


def match(a, b, winner):
    return json.dumps({"event-type": "match", "user-a": a, "user-b": b, "winner": winner})


@pytest.mark.parametrize("source", ["made up", "sf0.001"])
def test_strengths_are_the_most_likely_ones(spark, data_root, source):
    if source == "made up":
        log = raw_log(spark, [match("best", "b", "best")] * 40 + [match("b", "c", "c"), match("c", "b", "b"), match("c", "d", "c")]
                      + [match("x", "y", "y")] * 2 + [match("b", "b", "b"), match("b", "lost", "z"), match("b", None, "b")])
    else:
        log = read_raw_events(spark, os.path.join(data_root, source))
    decoded = events.forwarded_events(log)
    results, played = Counter(), Counter()
    for r in decoded.where("event_type = 'match'").select("user_a", "user_b", "winner").collect():
        if None not in (r["user_a"], r["user_b"]) and r["user_a"] != r["user_b"] and r["winner"] in (r["user_a"], r["user_b"]):
            results[r["winner"], r["user_b"] if r["winner"] == r["user_a"] else r["user_a"]] += 1
            played.update((r["user_a"], r["user_b"]))
    want = newton(results)
    got = {r["player_id"]: r for r in strengths.player_strengths(decoded).collect()}
    assert {p: r["matches"] for p, r in got.items()} == dict(played)
    assert all(abs(np.log(r["strength"]) - want[p]) <= 0.01 for p, r in got.items())
    assert sum(r["wins"] for r in got.values()) == results.total()


def test_no_match_gives_no_player(spark):
    assert strengths.player_strengths(events.forwarded_events(raw_log(spark, ["{}"]))).collect() == []


def test_no_step_broadcasts_its_players(spark, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def recorded(self, path):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    found = strengths.player_strengths(events.forwarded_events(raw_log(spark, [match("a", "b", "a")])))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)
