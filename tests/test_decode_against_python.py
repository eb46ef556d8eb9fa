"""Decoding, quarantine and cleaning over whole tables, checked row by row
against the plain-Python statement of each rule."""

import json
import os

import pyarrow.parquet as pq
import pytest

import brute
from gamelens.plans import batch

FOLDERS = ["sf0.01", "odd"]


def _payloads(data_root, folder):
    table = pq.read_table(os.path.join(data_root, folder, "raw_events.parquet"),
                          columns=["msg_offset", "value"])
    return dict(zip(table.column("msg_offset").to_pylist(), table.column("value").to_pylist()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_all_events_matches_python(spark, data_root, folder):
    payloads = _payloads(data_root, folder)
    got = {r["msg_offset"]: r.asDict() for r in batch.parse_all_events(spark, os.path.join(data_root, folder)).collect()}
    assert set(got) == set(payloads)
    for offset, value in payloads.items():
        row = dict(got[offset])
        row.pop("msg_offset")
        assert row == brute.mixed_fields(value), (offset, value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_python(spark, data_root, folder):
    payloads = _payloads(data_root, folder)
    got = {r["msg_offset"]: r["reject_reason"]
           for r in batch.quarantine_bad_events(spark, os.path.join(data_root, folder)).collect()}
    want = {o: brute.reject_reason(v) for o, v in payloads.items()}
    want = {o: r for o, r in want.items() if r is not None}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrich_matches_python(spark, data_root, folder):
    payloads = _payloads(data_root, folder)
    got = {r["msg_offset"]: r["event"] for r in batch.enrich_events(spark, os.path.join(data_root, folder)).collect()}
    forwarded = {o for o, v in payloads.items() if brute.reject_reason(v) is None}
    assert set(got) == forwarded
    for offset in forwarded:
        want = brute.clean(brute.parse(payloads[offset]))
        have = json.loads(got[offset], parse_float=brute.Decimal)
        assert have == want, offset
        # Cleaning is idempotent.
        assert brute.clean(have) == have


def test_forwarded_plus_quarantined_is_everything(spark, data_root):
    folder = os.path.join(data_root, "odd")
    total = batch.parse_all_events(spark, folder).count()
    assert batch.enrich_events(spark, folder).count() + batch.quarantine_bad_events(spark, folder).count() == total


@pytest.mark.parametrize("folder", FOLDERS)
def test_platform_upper_case_matches_python(spark, data_root, folder):
    payloads = _payloads(data_root, folder)
    path = os.path.join(data_root, folder)
    got = {r["msg_offset"]: (r["platform"], r["platform_upper"]) for r in batch.upper_platform(spark, path).collect()}
    want = {}
    nested = {}
    for offset, value in payloads.items():
        doc = brute.usable(value)
        if doc is None:
            continue
        if type(doc.get("platform")) is str:
            want[offset] = (doc["platform"], doc["platform"].upper())
        pm = [doc.get(k) for k in brute.POSTMATCH]
        ups = [p["platform"].upper() if isinstance(p, dict) and type(p.get("platform")) is str else None for p in pm]
        if any(u is not None for u in ups):
            nested[offset] = tuple(ups)
    assert got == want
    got_nested = {r["msg_offset"]: (r["user_a_platform"], r["user_b_platform"])
                  for r in batch.upper_nested_platform(spark, path).collect()}
    assert got_nested == nested


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_enriched_events_matches_python(spark, data_root, folder):
    payloads = _payloads(data_root, folder)
    path = os.path.join(data_root, folder)
    got = {r["msg_offset"]: r.asDict() for r in batch.parse_enriched_events(spark, path).collect()}
    want = {}
    for offset, value in payloads.items():
        if brute.reject_reason(value) is not None:
            continue
        row = brute.mixed_fields(value)
        if row["platform"] is not None:
            row["platform"] = row["platform"].upper()
        if row["country"] is not None:
            row["country"] = brute.COUNTRY_NAMES.get(row["country"], row["country"])
        want[offset] = dict(msg_offset=offset, **row)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_match_events_matches_python(spark, data_root, folder):
    payloads = _payloads(data_root, folder)
    path = os.path.join(data_root, folder)
    got = {r["msg_offset"]: r.asDict(recursive=True) for r in batch.parse_match_events(spark, path).collect()}
    want = {}
    for offset, value in payloads.items():
        doc = brute.usable(value)
        if doc is None or doc.get("event-type") != "match":
            continue

        def info(p):
            if not isinstance(p, dict):
                return None
            return dict(coin_balance_after_match=p.get("coin-balance-after-match") if brute.is_int(p.get("coin-balance-after-match")) else None,
                        level_after_match=p.get("level-after-match") if brute.is_int(p.get("level-after-match")) else None,
                        device=brute.string(p.get("device")), platform=brute.string(p.get("platform")))
        want[offset] = dict(msg_offset=offset, time=brute.epoch(doc.get("time")),
                            user_a=brute.ident(doc.get("user-a")), user_b=brute.ident(doc.get("user-b")),
                            winner=brute.ident(doc.get("winner")),
                            game_tier=doc.get("game-tier") if brute.is_int(doc.get("game-tier")) else None,
                            duration=doc.get("duration") if brute.is_int(doc.get("duration")) else None,
                            user_a_info=info(doc.get("user-a-postmatch-info")),
                            user_b_info=info(doc.get("user-b-postmatch-info")))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation_matches_python(spark, data_root, folder):
    payloads = _payloads(data_root, folder)
    got = {r["msg_offset"]: (r["event_type"], r["violations"])
           for r in batch.validate_raw_events(spark, os.path.join(data_root, folder)).collect()}
    want = {}
    for offset, value in payloads.items():
        doc = brute.usable(value)
        if doc is not None:
            want[offset] = (brute.string(doc.get("event-type")), brute.violations(doc))
    assert got == want
