"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from daybook.analytics import pages, sessions
from daybook.catalog import QUERIES
from daybook.datasets import CLICKSTREAM, TRANSACTIONS
from daybook.operators import joins
from daybook.operators.cleaning import deduplicate_with_counts, parse_columns
from daybook.operators.ordered import as_of_join, with_lag
from daybook.sources.tables import RawTables


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def tables(spark, sample_tables):
    return RawTables(spark, sample_tables)


@pytest.fixture
def one_key(spark):
    """Yield a single-key DataFrame, with AQE off so coalescing doesn't hide the row distribution."""
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield spark.range(20_000).withColumn("key", F.floor(F.col("id") / 20_000))
    spark.conf.set("spark.sql.adaptive.enabled", True)


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_cleaning_and_conversion_shuffle_once_with_partial_aggregation(tables, plan_of):
    cleaned_df = deduplicate_with_counts(
        parse_columns(tables.raw(TRANSACTIONS), TRANSACTIONS)
    )
    plan = plan_of(tables.rates().convert(cleaned_df))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert re.search("BroadcastHashJoin .* LeftOuter", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_timestamp_filters_do_not_repeat_parsing(tables, plan_of):
    plan = plan_of(
        pages.count_hourly_views(parse_columns(tables.raw(CLICKSTREAM), CLICKSTREAM))
    )
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("currency_inventory", "currency:string"),
        ("delivery_volume_anomalies", "ingest_date:date"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_tables, plan_of, name, columns):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, sample_tables))
    )
    assert {schema.removesuffix(",ingest_date:date") for schema in schemas} == {columns}


def test_top_pages_applies_group_limit_before_final_shuffle(tables, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(pages.get_top_pages(tables.clicks()))
    )


def test_clicks_are_matched_to_payments_with_one_sort_and_no_join(tables, plan_of):
    plan = plan_of(
        sessions.clicks_before(tables.cleaned(TRANSACTIONS), tables.clicks())
    )
    assert "Join" not in plan
    assert plan.count("Sort ") == 1


def test_salted_lookup_join_spreads_hot_key_across_partitions(one_key, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    assert (
        get_max_partition_share(
            joins.lookup_join(one_key, one_key.groupBy("key").count(), ["key"])
        )
        < 0.25
    )


@pytest.mark.parametrize("width", [50, 10**9])
def test_with_lag_spreads_hot_key_across_partitions(one_key, width):
    lagged_df = with_lag(
        one_key, ["key"], ["id"], F.floor(one_key.id / width), "id", "previous"
    )
    assert get_max_partition_share(lagged_df) < 0.25


@pytest.mark.parametrize("width", [50, 10**9])
def test_as_of_join_spreads_hot_key_across_partitions(one_key, width):
    events_df = one_key.withColumnRenamed("id", "at")
    joined_df = as_of_join(
        one_key,
        events_df,
        ["key"],
        "id",
        "at",
        lambda position: F.floor(position / width),
    )
    assert get_max_partition_share(joined_df.filter("at = id")) < 0.25
