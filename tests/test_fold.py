"""The ordered fold equals applying revisions one at a time (brute force), for random
revision histories with ties, NULL versions, repeated rows and stored duplicates."""

import datetime as dt
import random

import pytest
from pyspark.sql.types import StructField, StructType, TimestampType

from tremor.operators import revisions
from tremor.schemas import STORED_RAW_COLUMNS, STORED_RAW_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2022, 3, 1, tzinfo=UTC)


def _row(key, version, mag):
    u = None if version is None else BASE + dt.timedelta(hours=version)
    t = BASE + dt.timedelta(hours=mag)
    return (key, t, u, float(mag), None, 35.0, -118.0, None, None, None, t.date())


def _replay(stored, arriving):
    """Sequential application: arriving is already in application order."""
    state = {}
    for r in stored:
        state.setdefault(r[0], []).append(r)
    for r in arriving:
        rows = state.get(r[0])
        if rows is None:
            state[r[0]] = [r]
            continue
        state[r[0]] = [
            r if (s[2] is not None and r[2] is not None and r[2] > s[2]) else s for s in rows
        ]
    return sorted(x for rows in state.values() for x in rows)


def _order_key(r):
    received, row = r
    version = row[2]
    return (received, version is None, -(version.timestamp()) if version is not None else 0.0)


@pytest.mark.parametrize("seed", range(6))
def test_fold_equals_sequential_replay(spark, seed):
    rnd = random.Random(seed)
    keys = [f"k{i}" for i in range(12)]
    stored = []
    for k in rnd.sample(keys, 6):
        stored.append(_row(k, rnd.choice([None, 1, 3, 5]), rnd.randint(0, 9)))
    stored.append(stored[0])  # a key stored twice
    arriving = []
    for _ in range(60):
        k = rnd.choice(keys)
        arriving.append((rnd.randint(0, 8), _row(k, rnd.choice([None, 0, 2, 3, 4, 6]), rnd.randint(0, 9))))
    arriving.append(arriving[0])  # an exact repeat
    # Application order: received_at, then greatest version first with NULL last. Rows tied
    # on all three are exact repeats or equal-version rows whose order the rule leaves open,
    # so the brute force takes the same tie-break as the fold: the smallest remaining columns.
    arriving.sort(key=lambda r: (_order_key(r), r[1][1:]))
    expected = _replay(stored, [r for _, r in arriving])

    s = spark.createDataFrame(stored, STORED_RAW_SCHEMA)
    rows = spark.createDataFrame(
        [(*r, dt.datetime(2023, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=rec)) for rec, r in arriving],
        StructType(STORED_RAW_SCHEMA.fields + [StructField("received_at", TimestampType())]),
    )
    folded = revisions.fold(s, rows, revisions.arrival_order())
    got = sorted(
        tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r)
        for r in revisions.merged_table(folded).collect()
    )
    assert got == sorted(tuple(x) for x in expected)
    assert list(revisions.merged_table(folded).columns) == list(STORED_RAW_COLUMNS)

    # The change set alone (used by incremental merges) equals the changed rows of the fold.
    cols = [*STORED_RAW_COLUMNS, "_action", "_old_updated", "_old_event_date"]

    def as_rows(df):
        return sorted(
            (tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r) for r in df.select(*cols).collect()),
            key=lambda t: tuple((v is None, str(v)) for v in t),
        )

    changes = revisions.fold_changes(s, rows, revisions.arrival_order())
    assert as_rows(changes) == as_rows(revisions.changes(folded))

    # Into an empty store, the replay equals the brute force from nothing.
    fresh = sorted(
        tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r)
        for r in revisions.replay(rows, revisions.arrival_order()).collect()
    )
    assert fresh == sorted(tuple(x) for x in _replay([], [r for _, r in arriving]))
