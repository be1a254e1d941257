"""The log of a backfill against a plain replay of the runs, one by one. All rows are made up."""

import datetime as dt
import random

import pytest

from tremor.plans.backfill_log import run_log


def at(minute):
    return None if minute is None else dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def replay(store, rows, runs):
    """Applies each run's newest row per id to a list of stored (id, version) pairs."""
    store, log = list(store), []
    for run, reset in sorted(runs):
        fetched = [(i, v) for r, i, v in rows if r == run]
        batch = {}
        for i, v in fetched:
            batch[i] = max([x for x in (v, batch.get(i)) if x is not None], default=None)
        if reset and batch:
            store = []
        known = {i for i, _ in store}
        newer = [(i, u) for i, u in store if u is not None and batch.get(i) is not None and batch[i] > u]
        store = [(i, batch[i]) if (i, u) in newer else (i, u) for i, u in store]
        added = [(i, v) for i, v in batch.items() if i not in known]
        store += added
        log.append((run, len(fetched), len(added), len(newer), len(store)))
    return log


@pytest.mark.parametrize("seed", range(6))
def test_log_equals_a_replay(spark, seed):
    rng = random.Random(seed)
    version = lambda: rng.choice([None, *range(6)])
    store = [(rng.choice("abcdef"), version()) for _ in range(rng.choice((0, 8)))]
    runs = [(i, rng.random() < 0.2) for i in range(1, 9)]
    rows = [(rng.randint(1, 7), rng.choice("abcdefghij"), version()) for _ in range(60)]
    log = run_log(
        spark.createDataFrame([(i, at(v)) for i, v in store], "id string, updated timestamp"),
        spark.createDataFrame([(r, i, at(v)) for r, i, v in rows], "run_id long, id string, updated timestamp"),
        spark.createDataFrame(runs, "run_id long, reset boolean"),
    )
    assert sorted(tuple(r) for r in log.collect()) == replay(store, rows, runs)
