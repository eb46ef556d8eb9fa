"""The bucketed as-of lookup against a brute-force scan, on random rows with
ties, NULL keys and times, and one key holding most of the rows."""

import random

import pytest
from pyspark.sql import functions as F

from gamelens.operators.asof import asof_latest
from gamelens.sources.tables import read_raw_events
from helpers import write_raw_log


def brute(left, right):
    out = {}
    for lid, key, t in left:
        best = None
        if key is not None and t is not None:
            for rkey, rt, val in right:
                if rkey == key and rt is not None and rt <= t:
                    cand = (rt, val)
                    best = cand if best is None or cand > best else best
        out[lid] = best
    return out


@pytest.mark.parametrize("bucket", [1, 7, 60, 10_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_asof_matches_brute_force(spark, bucket, seed):
    rnd = random.Random(seed)
    keys = ["hot"] * 8 + ["a", "b", "c", None]
    left = [(i, rnd.choice(keys), rnd.choice([None] + list(range(0, 200)))) for i in range(400)]
    right = [(rnd.choice(keys), rnd.choice([None] + list(range(0, 200))), rnd.choice(["x", "y", "z"]))
             for _ in range(150)]
    ldf = spark.createDataFrame(left, "id long, key string, t long")
    rdf = spark.createDataFrame(right, "key string, rt long, val string")
    got = asof_latest(ldf, rdf, "key", "t", "rt", {"best": F.struct("rt", "val")}, bucket)
    rows = got.collect()
    assert len(rows) == len(left)
    have = {r["id"]: (tuple(r["best"]) if r["best"] is not None else None) for r in rows}
    assert have == brute(left, right)


@pytest.mark.parametrize("bucket", [1, 60])
def test_one_pass_asof_matches_brute_force(spark, bucket):
    from gamelens.operators.asof import asof_latest_one_pass
    rnd = random.Random(bucket)
    keys = ["hot"] * 6 + ["a", "b", None]
    left = [(i, rnd.choice(keys), rnd.choice([None] + list(range(0, 100)))) for i in range(300)]
    right = [(rnd.choice(keys), rnd.choice([None] + list(range(0, 100))), rnd.choice(["x", "y"])) for _ in range(100)]
    rows = [(i, k, t, None, False) for i, k, t in left] + [(None, k, t, v, True) for k, t, v in right]
    df = spark.createDataFrame(rows, "id long, key string, t long, val string, fact boolean")
    got = asof_latest_one_pass(df, F.col("key"), F.col("t"), F.col("fact"), ~F.col("fact"),
                               {"best": F.struct("t", "val")}, ["id"], bucket).collect()
    assert len(got) == len(left)
    have = {r["id"]: (tuple(r["best"]) if r["best"] is not None else None) for r in got}
    assert have == brute(left, right)


def test_the_summary_of_a_decoded_log_is_not_broadcast(spark, scratch):
    from gamelens.operators import attribution, events
    folder = write_raw_log(spark, scratch, ['{"event-type":"init","time":1,"user-id":"u","country":"US"}',
                                            '{"event-type":"match","time":90,"user-a":"u","user-b":"v"}'])
    found = attribution.attribute_country(events.all_events(read_raw_events(spark, folder)), with_launches=True)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r["country"], r["has_launch"]) for r in found.collect()] == [("US", True)]
