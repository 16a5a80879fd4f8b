"""Test the skew-resistant operators against brute force, with a hot key in half of the rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.frames import create_local_df
from daybook.operators import joins
from daybook.operators.ordered import as_of_join, with_row_number, with_lag
from daybook.operators.quantiles import exact_quantiles
from tests.support import assert_same_rows, collect_rows

_rng = random.Random(3)
ROWS = [
    (n, _rng.choice([0, _rng.randint(0, 9)]), _rng.randint(-200, 200))
    for n in range(600)
]


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, "id int, key int, place int")


def groups():
    by_key = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (row[2], row[0])):
        by_key[row[1]].append(row)
    return by_key


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_native_join(spark, rows, either_join, how):
    rows = rows.withColumn("key", F.nullif("key", F.lit(9)))
    lookup_df = create_local_df(
        spark, [(0, "hot"), (1, None), (None, "no key")], "key int, fact string"
    )
    result_df = joins.lookup_join(rows, lookup_df, ["key"], how)
    assert collect_rows(result_df, "id", "fact") == collect_rows(
        rows.join(lookup_df, "key", how), "id", "fact"
    )


def test_bloom_filter_has_no_false_negatives_including_null_keys(
    spark, rows, either_join
):
    rows = rows.withColumn("key", F.nullif("key", F.lit(9)))
    keys_df = create_local_df(spark, [(1,), (1,), (None,)], "key int")
    bloom_filter = joins.BloomFilter(keys_df, ["key"], 3)
    passed_ids = [row_id for (row_id,) in collect_rows(bloom_filter.passed(rows), "id")]
    assert {row_id for row_id, key, _ in ROWS if key in (1, 9)} <= set(passed_ids)
    assert len(passed_ids) == len(set(passed_ids)) < len(ROWS) / 2
    assert collect_rows(
        bloom_filter.passed(rows).union(bloom_filter.held_back(rows))
    ) == collect_rows(rows)


def test_with_group_total_adds_sum_per_key(rows, either_join):
    totals = {
        key: sum(position for *_, position in group) for key, group in groups().items()
    }
    result_df = joins.with_group_total(rows, ["key"], "place", "total")
    assert collect_rows(result_df, "id", "total") == [
        (row_id, totals[key]) for row_id, key, _ in ROWS
    ]


@pytest.mark.parametrize("width", [1, 17, 1000])
def test_with_lag_crosses_bucket_boundaries(rows, width):
    result_df = with_lag(
        rows, ["key"], ["place", "id"], F.floor(rows.place / width), "id", "last"
    )
    expected = [
        (row[0], previous_row[0])
        for group in groups().values()
        for previous_row, row in zip([(None,), *group], group)
    ]
    assert_same_rows(collect_rows(result_df, "id", "last"), expected)


@pytest.mark.parametrize("width", [1, 17, 1000])
def test_as_of_join_matches_latest_event_at_or_before_each_row(spark, width):
    events = {(key, position): row_id for row_id, key, position in ROWS[::9]}
    probe_rows = [*ROWS, (-1, None, 5), (-2, 0, None)]
    event_rows = [
        (*key_and_position, row_id) for key_and_position, row_id in events.items()
    ]
    result_df = as_of_join(
        create_local_df(spark, probe_rows, "id int, key int, place int"),
        create_local_df(
            spark,
            [*event_rows, (None, 0, -1), (0, None, -1)],
            "key int, at int, event int",
        ),
        ["key"],
        "place",
        "at",
        lambda position: F.floor(position / width),
    )

    def get_latest_event(key, position):
        candidates = [
            at
            for event_key, at in events
            if event_key == key and position is not None and at <= position
        ]
        return events[key, max(candidates)] if candidates else None

    expected = [
        (row_id, get_latest_event(key, position))
        for row_id, key, position in probe_rows
    ]
    assert_same_rows(collect_rows(result_df, "id", "event"), expected)


def test_row_numbers_are_consecutive_across_partitions(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df = with_row_number(rows, ["key"], ["place", "id"], "no")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [
        (row[0], row_number)
        for group in groups().values()
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(collect_rows(numbered_df, "id", "no"), expected)


def test_quantiles_are_exact_in_groups_larger_than_the_sketch(spark, either_join):
    rng = random.Random(5)
    values = {
        "large": [rng.lognormvariate(0, 2) for _ in range(60_001)],
        "tied": [float(rng.randint(1, 3)) for _ in range(30_000)],
        **{f"of {n}": [float(value) for value in range(n)] for n in range(1, 9)},
    }
    df = create_local_df(
        spark, [(k, v) for k in values for v in values[k]], "key string, value double"
    )
    probabilities = {"least": 0.0, "q1": 0.25, "q3": 0.75, "greatest": 1.0}
    expected = [
        (
            key,
            *(
                sorted(group)[max(math.ceil(p * len(group)), 1) - 1]
                for p in probabilities.values()
            ),
        )
        for key, group in values.items()
    ]
    assert Counter(
        collect_rows(exact_quantiles(df, ["key"], "value", probabilities))
    ) == Counter(expected)
