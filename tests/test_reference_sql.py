"""Each batch query with reference SQL equals that SQL run by DuckDB."""

import os
from collections import Counter

import duckdb
import pytest

from gamelens.plans import batch, jobs
from gamelens.plans.reference_sql import REFERENCE_SQL

ORDERED = {"ordered_daily_report", "daily_report_head", "daily_users_report"}
STREAM_VARIANTS = {"players_latest_launch_stream": "players_latest_launch",
                   "attribute_country_from_accounts_stream": "attribute_country_from_accounts"}
TABLES = ("raw_events", "player_accounts", "country_codes")


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _spark_rows(spark, folder, name):
    query = getattr(batch, name, None) or getattr(jobs, name)
    return [tuple(r) for r in query(spark, folder).collect()]


def _normalize(rows):
    out = []
    for row in rows:
        norm = []
        for v in row:
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            norm.append(v)
        out.append(tuple(norm))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    want = _normalize(_duckdb_rows(folder, REFERENCE_SQL[name]))
    got = _normalize(_spark_rows(spark, folder, name))
    if name in ORDERED:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])


@pytest.mark.parametrize("name", sorted(STREAM_VARIANTS))
def test_stream_variant_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    want = _normalize(_duckdb_rows(folder, REFERENCE_SQL[STREAM_VARIANTS[name]]))
    got = _normalize(_spark_rows(spark, folder, name))
    assert Counter(got) == Counter(want)
