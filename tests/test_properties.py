"""Properties of the merge and the rollup on generated inputs (all rows made up here)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tremor.operators import revisions
from tremor.schemas import STORED_RAW_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2022, 3, 1, tzinfo=UTC)

row = st.tuples(
    st.sampled_from(["a", "b", "c", "d", "A", " a"]),  # ids differ by case and spaces
    st.integers(0, 72),  # origin hour
    st.one_of(st.none(), st.integers(0, 5)),  # version hour
    st.one_of(st.none(), st.floats(2.5, 6.0, allow_nan=False).map(lambda x: round(x, 2))),
)


def _df(spark, rows):
    data = []
    for key, hour, version, mag in rows:
        t = BASE + dt.timedelta(hours=hour)
        u = None if version is None else BASE + dt.timedelta(hours=version)
        data.append((key, t, u, mag, 1.0, 35.0, -118.0, None, None, None, t.date()))
    return spark.createDataFrame(data, STORED_RAW_SCHEMA)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck), derandomize=True)
@given(stored=st.lists(row, max_size=6), batch=st.lists(row, min_size=1, max_size=8))
def test_merge_properties(spark, stored, batch):
    s, b = _df(spark, stored), _df(spark, batch)
    once = revisions.merged_table(revisions.merge_batch(s, b))
    once_rows = once.collect()
    # Applying the same batch again changes nothing.
    again = revisions.merge_batch(spark.createDataFrame(once_rows, STORED_RAW_SCHEMA), b)
    assert again.where(F.col("_action").isNotNull()).count() == 0
    # No key gains copies: stored copies stay, new keys appear once.
    before = {}
    for r in stored:
        before[r[0]] = before.get(r[0], 0) + 1
    after = {}
    for r in once_rows:
        after[r["id"]] = after.get(r["id"], 0) + 1
    for key, n in after.items():
        assert n == before.get(key, 1)
    # The greatest stored version of a key never decreases.
    best_before = {}
    for key, _, version, _ in stored:
        if version is not None:
            v = BASE + dt.timedelta(hours=version)
            best_before[key] = max(best_before.get(key, v), v)
    best_after = {}
    for r in once_rows:
        if r["updated"] is not None:
            v = r["updated"].astimezone(UTC)
            best_after[r["id"]] = max(best_after.get(r["id"], v), v)
    for key, v in best_before.items():
        assert best_after[key] >= v
