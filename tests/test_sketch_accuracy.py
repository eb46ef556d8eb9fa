"""The distinct-user sketch stays within its stated error of the exact count."""

import math
import os

import pytest

from gamelens.plans import batch


@pytest.mark.parametrize("approx_name, exact_width", [("distinct_users_per_minute", 60), ("distinct_users_per_day", 86400)])
def test_sketch_error_bounds(spark, data_root, approx_name, exact_width):
    from gamelens.operators import events, metrics
    from gamelens.sources.tables import read_raw_events
    folder = os.path.join(data_root, "sf0.1")
    approx = {(r[0], r[1]): r[2] for r in getattr(batch, approx_name)(spark, folder).collect()}
    exact_df = metrics.distinct_users_per_window(events.forwarded_events(read_raw_events(spark, folder)),
                                                 exact_width, exact=True)
    exact = {(r[0], r[1]): r[2] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    errors = []
    for key, want in exact.items():
        got = approx[key]
        if want == 0:
            assert got == 0
            continue
        assert abs(got - want) <= 0.25 * want
        errors.append((got - want) / want)
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.07
