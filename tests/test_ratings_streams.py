"""Current ratings: batch rule, batch merges and streams give the same table."""

import datetime as dt
import random

import pytest
from minekit.plans.rentals import upsert_daily_batches
from minekit.sources.lines import read_baskets, read_item_sets

EVENT_SCHEMA = "rating_id bigint, member_id bigint, film_id bigint, stars int, rated_at timestamp, ingested_at timestamp"
T0 = dt.datetime(2024, 1, 1)


def made_up_events(seed=3, n=400):
    rng = random.Random(seed)
    rows = []
    for rid in range(n):
        rated = T0 + dt.timedelta(days=rng.randint(0, 30), seconds=rng.choice([0, 5, 10]))
        ingested = rated + dt.timedelta(days=rng.choice([0, 0, 0, 2, 40]), seconds=rng.randint(0, 3))
        stars = rng.choice([None, 0, 1, 2, 3, 4, 5, 5])
        row = (rid, rng.randint(1, 12), rng.randint(1, 6), stars, rated, ingested)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)  # a repeated delivery
    rng.shuffle(rows)
    return rows


def brute_current(rows):
    best, seen = {}, {}
    for r in set(rows):
        key = (r[1], r[2])
        seen.setdefault(key, set()).add(r[0])
        if key not in best or (r[4], r[5], r[0]) > (best[key][4], best[key][5], best[key][0]):
            best[key] = r
    return {k: (v[3], v[4], v[0], len(seen[k])) for k, v in best.items()}


def as_table(df):
    return {(r.member_id, r.film_id): (r.stars, r.rated_at, r.rating_id, r.n_events) for r in df.collect()}


def test_daily_upsert_is_idempotent_and_resumes(spark, scratch):
    rows = made_up_events(seed=5)
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    first = as_table(upsert_daily_batches(events, f"{scratch}/upsert", days_per_merge=7))
    again = as_table(upsert_daily_batches(events, f"{scratch}/upsert", days_per_merge=7))
    assert first == again == brute_current(rows)


def rows_written(spark, root, tables):
    return sum(spark.read.parquet(f"{root}/{table}").count() for table in tables)


def made_up_days():
    """Made-up events: one a day, each of a cell of its own."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return [(n, n, 1, 3, start + dt.timedelta(days=n), start + dt.timedelta(days=n)) for n in range(10)]


def test_daily_upsert_does_not_write_all_cells_with_each_merge(spark, scratch):
    events = spark.createDataFrame(made_up_days(), EVENT_SCHEMA)
    assert upsert_daily_batches(events, f"{scratch}/upsert", days_per_merge=1).count() == 10
    # Ten own rows, and seven more where the eighth merge takes in those before it; 55 if all were written each time.
    assert rows_written(spark, f"{scratch}/upsert", [f"v={n}/table" for n in range(1, 11)]) == 17
