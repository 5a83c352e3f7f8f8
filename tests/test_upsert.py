"""Test the set-based upsert against a reference that applies updates to a dictionary row by row."""

import random
from datetime import timedelta
from functools import reduce

import pytest

from bellwether.operators.upsert import upsert_in_order, upsert_newest
from bellwether.sources.stored import FACT
from tests.helpers import (
    DEFAULT_TIMESTAMP,
    arrow_table,
    assert_same_rows,
    fact_row,
    make_df,
    month,
)

UPDATE_SCHEMA = (
    "series_id string, observation_date date, value double, captured_date date, captured_ts timestamp, "
    "source_key string, obs_index int"
)


def generate_upsert_case(seed: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    keys = [
        (series_id, month(60 * index, 1995))
        for series_id in "ABCDEFGHIJKLMNOP"
        for index in range(7)
    ]
    existing = [
        (
            *fact_row(
                *key,
                rng.choice((1, 2, 0, None)),
                rng.choice(("PASSED", "FAILED", None)),
                is_revised,
            ),
            None,
        )
        for key, is_revised in zip(
            rng.sample(keys, 70), rng.choices((True, False, None), k=70)
        )
    ]
    updates = []
    for index in range(220):
        captured_ts = DEFAULT_TIMESTAMP + timedelta(days=rng.randint(-1, 2))
        value = rng.choice((1.0, 2.0, 0.0, -0.0))
        updates.append(
            (
                *rng.choice(keys),
                value,
                captured_ts.date(),
                captured_ts,
                rng.choice("xyz"),
                index,
            )
        )
    rng.shuffle(updates)
    return existing, updates


def upsert_row_by_row(
    existing: list[tuple],
    updates: list[tuple],
    should_update=lambda old, captured_ts: True,
) -> list[tuple]:
    table = {row[:2]: dict(zip(FACT.columns, row)) for row in existing}
    for series_id, day, value, captured_date, captured_ts, source_key, _ in updates:
        old = table.get((series_id, day))
        if old is None or should_update(old, captured_ts):
            is_revised = (
                old is not None and old["value"] is not None and old["value"] != value
            )
            quality_flag = old["quality_flag"] if old else "PASSED"
            row = (
                series_id,
                day,
                value,
                captured_date,
                captured_ts,
                is_revised,
                quality_flag,
                source_key,
            )
            table[series_id, day] = dict(zip(FACT.columns, row))
    return [tuple(row.values()) for row in table.values()]


@pytest.mark.parametrize("seed", range(4))
def test_upsert_matches_row_by_row_reference(spark, seed):
    existing, updates = generate_upsert_case(seed)
    fact = upsert_in_order(
        make_df(spark, existing, FACT.schema),
        make_df(spark, updates, UPDATE_SCHEMA),
        ("source_key", "obs_index"),
    )
    expected = upsert_row_by_row(
        existing, sorted(updates, key=lambda update: update[5:])
    )
    assert_same_rows(fact, arrow_table(expected, FACT.schema))


@pytest.mark.parametrize(
    ("seed", "arrivals"), [(0, ["xyz"]), (1, ["y", "xz"]), (2, ["z", "y", "x"])]
)
def test_upsert_keeps_latest_capture_regardless_of_arrival_order(spark, seed, arrivals):
    existing, updates = generate_upsert_case(seed)
    batches = [
        make_df(
            spark, [update for update in updates if update[5] in files], UPDATE_SCHEMA
        )
        for files in arrivals
    ]
    fact = reduce(upsert_newest, batches, make_df(spark, existing, FACT.schema))
    sorted_updates = sorted(updates, key=lambda update: update[4:])
    expected = upsert_row_by_row(
        existing,
        sorted_updates,
        lambda old, captured_ts: captured_ts >= old["captured_ts"],
    )
    assert_same_rows(
        fact.drop("is_revised"),
        arrow_table(expected, FACT.schema).drop_columns("is_revised"),
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_patch_over_history_matches_row_by_row_upsert_of_current_rows(spark, crowded):
    (outdated, _), (newer, updates) = generate_upsert_case(5), generate_upsert_case(6)
    history = [(*row, 0, False) for row in outdated] + [
        (*row, 3, n % 4 == 0) for n, row in enumerate(newer)
    ]
    current = [
        row[:-2] for row in {row[:2]: row for row in history}.values() if not row[-1]
    ]
    fact = make_df(spark, history, f"{FACT.schema}, patch long, is_deleted boolean")
    order_cols = ("source_key", "obs_index")
    patch = upsert_in_order(
        fact,
        make_df(spark, updates, UPDATE_SCHEMA),
        order_cols,
        as_patch=True,
        crowded=crowded,
    )
    table = upsert_row_by_row(current, sorted(updates, key=lambda update: update[5:]))
    updated_keys = {row[:2] for row in updates}
    assert_same_rows(
        patch,
        arrow_table([row for row in table if row[:2] in updated_keys], FACT.schema),
    )
