"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from labcohort.operators.components import connected_components
from labcohort.operators.filters import filter_allowlist, filter_null_or_allowlist
from labcohort.operators.joins import join_sparse_lookup, natural_join
from labcohort.operators.periods import flatten_periods, lookup_value_as_of
from labcohort.operators.prefilter import IdPrefilter, KeyPrefilter
from labcohort.operators.proximity import flag_within_gap, join_within
from labcohort.operators.sequences import (
    add_running_aggregates,
    max_before,
    min_after,
    row_index,
    sum_after,
    sum_before,
    join_as_of_bidirectional,
)
from labcohort.operators.sizing import BROADCAST_BYTES, broadcast_if_small
from labcohort.operators.spacing import filter_min_interval
from labcohort.storage.scratch import stage
from tests.support.compare import assert_same_rows, plan_of, values
from tests.support.tables import at

KEYS = ["hot"] * 4 + ["a", "b", None]
HOUR = timedelta(hours=1)


@pytest.fixture
def rng():
    return random.Random(3)


def generate_keyed_timestamps(rng, count, hours=200):
    """Return distinct (key, timestamp) pairs, each within one microsecond of a whole hour."""
    return list(
        {
            (
                rng.choice(KEYS),
                at("00:00")
                + rng.randrange(hours) * HOUR
                + rng.choice([-1, 0, 0, 1]) * timedelta.resolution,
            ): None
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_allowlist_filters_differ_only_in_null_handling(spark, as_table):
    df = spark.createDataFrame([(None,), (0,), (1,), (3_000_000_000,)], "code long")
    codes = [0, 0, 3_000_000_000]
    if as_table:
        codes = spark.createDataFrame([(code,) for code in codes], "listed long")
    assert values(filter_allowlist(df, "code", codes), "code") == [0, 3_000_000_000]
    assert values(filter_null_or_allowlist(df, "code", codes), "code") == [
        None,
        0,
        3_000_000_000,
    ]
    assert values(filter_null_or_allowlist(df, "code", []), "code") == [None]


def test_natural_join_matches_pandas_merge(spark, rng, at_any_size):
    left = [(rng.choice(KEYS), i % 50, rng.choice(["x", "", None])) for i in range(90)]
    right = [(rng.choice(["x", "", None]), rng.choice(KEYS), i % 30) for i in range(60)]
    joined_df = natural_join(
        stage(spark.createDataFrame(left, "k string, a long, j string")),
        stage(spark.createDataFrame(right, "j string, k string, b long")),
    )
    expected_pdf = pd.merge(
        pd.DataFrame(left, columns=list("kaj")),
        pd.DataFrame(right, columns=list("jkb")),
    )
    assert joined_df.columns == list(expected_pdf.columns)
    assert_same_rows(joined_df.collect(), expected_pdf.itertuples(index=False))


def test_natural_join_distributes_skewed_key_across_partitions(spark, at_any_size):
    left_df = stage(spark.range(300, numPartitions=1).selectExpr("1 AS k", "id AS a"))
    joined_df = natural_join(left_df, left_df.withColumnRenamed("a", "b"))
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 300 * 300
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_natural_join_requires_common_column(spark):
    with pytest.raises(ValueError, match="share no column"):
        natural_join(spark.range(1), spark.range(1).toDF("other"))


def test_broadcast_requires_known_size_below_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})

    def is_broadcast(df):
        return "BroadcastHashJoin" in plan_of(
            spark.range(9).join(broadcast_if_small(df), "id")
        )

    staged_df = stage(spark.range(9))
    assert is_broadcast(staged_df)
    assert not is_broadcast(spark.createDataFrame([(1,)], "id long"))
    settings({BROADCAST_BYTES: 10})
    assert not is_broadcast(staged_df)


def test_sparse_lookup_preserves_all_rows_and_matches_id_zero(spark):
    rows = [(i, [None, 0, 0, 1, 2][i % 5]) for i in range(100)]
    result_df = join_sparse_lookup(
        spark.createDataFrame(rows, "n long, id long"),
        spark.createDataFrame([(0, "zero"), (1, "one")], "id long, text string"),
        "id",
        spread_by="n",
    )
    expected = [(i, {0: "zero", 1: "one"}.get(key)) for i, key in rows]
    assert_same_rows(result_df.select("n", "text").collect(), expected)


def test_id_prefilter_keeps_target_ids_with_bounded_false_positives(spark, at_any_size):
    target_ids = [None, 0, -70_000, -1, 50_000, 50_001]
    prefilter = IdPrefilter(
        stage(spark.createDataFrame(zip(target_ids), "id long")), "id"
    )
    id_counts = Counter(
        values(prefilter.apply(spark.range(-300_000, 300_000), "id"), "id")
    )
    assert all(id_counts[key] == 1 for key in target_ids[1:])
    assert len(id_counts) < 150_000


@pytest.mark.parametrize(
    "broadcast_bytes, most", [(8 << 20, 52), (400, 150), (0, 2002)]
)
def test_key_prefilter_splits_rows_without_false_negatives(
    spark, settings, broadcast_bytes, most
):
    settings({BROADCAST_BYTES: broadcast_bytes})
    keys = [(None, "a"), (1, None), *[(i, f"k{i}") for i in range(-1000, 1000)]]
    target_keys = keys[:2] + keys[2::40]
    prefilter = KeyPrefilter(
        stage(spark.createDataFrame(target_keys, "id long, text string"))
    )
    df = spark.createDataFrame(keys, "id long, text string")
    passed = prefilter.passed(df).collect()
    assert set(target_keys) <= set(map(tuple, passed)) and len(passed) <= most
    assert_same_rows(passed + prefilter.rejected(df).collect(), keys)
    assert "hashpartitioning" not in plan_of(prefilter.passed(df))


def test_running_aggregates_match_brute_force(spark, rng, at_any_size):
    rows = [
        (rng.choice(KEYS), i, rng.choice([None, *range(-5, 50)])) for i in range(300)
    ]
    aggs = {
        "a": sum_before("v"),
        "b": sum_after("v"),
        "c": max_before("v"),
        "d": min_after("v"),
    }
    result_df = add_running_aggregates(
        stage(spark.createDataFrame(rows, "k string, o long, v long")),
        ["k"],
        ["o"],
        aggs,
    )
    expected = []
    for key, position, value in rows:
        before = [v for k, o, v in rows if k == key and o < position and v is not None]
        after = [v for k, o, v in rows if k == key and o > position and v is not None]
        agg_specs = [(sum, before), (sum, after), (max, before), (min, after)]
        expected.append(
            (
                key,
                position,
                value,
                *[agg(inputs) if inputs else None for agg, inputs in agg_specs],
            )
        )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("keys", [["k"], []])
def test_row_index_is_contiguous_with_duplicate_rows(spark, rng, at_any_size, keys):
    rows = [
        ("hot", rng.choice([None, "10", "9", "9", "Ｚ", "\U00020bb7"]))
        for _ in range(120)
    ]
    indexed_df = row_index(
        stage(spark.createDataFrame(rows, "k string, text string")), keys, ["text"]
    )
    sorted_texts = sorted((text for _, text in rows), key=lambda text: text or "")
    assert_same_rows(
        indexed_df.select("row_index", "text").collect(), enumerate(sorted_texts)
    )


def test_as_of_join_matches_nearest_row_in_each_direction(spark, rng, at_any_size):
    left = generate_keyed_timestamps(rng, 150, hours=40)
    right = generate_keyed_timestamps(rng, 40, hours=40)
    dfs = [
        stage(spark.createDataFrame(side, "k string, t timestamp_ntz"))
        for side in (left, right)
    ]
    expected = [
        (
            key,
            time,
            max((t for k, t in right if k == key and t <= time), default=None),
            min((t for k, t in right if k == key and t > time), default=None),
        )
        for key, time in left
    ]
    result_df = join_as_of_bidirectional(*dfs, ["k"], "t").select(
        "k", "t", "earlier.t", "later.t"
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("before, after", [(3 * HOUR, 3 * HOUR), (0 * HOUR, 7 * HOUR)])
def test_join_within_bounds_are_inclusive(spark, rng, before, after):
    left = generate_keyed_timestamps(rng, 150)
    right = generate_keyed_timestamps(rng, 150)
    joined_df = join_within(
        spark.createDataFrame(left, "k string, a timestamp_ntz"),
        spark.createDataFrame(right, "k string, b timestamp_ntz"),
        ["k"],
        ("a", "b"),
        before,
        after,
    )
    expected = [
        (k, a, b)
        for k, a in left
        for j, b in right
        if k == j and a - before <= b <= a + after
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_flag_within_gap_matches_brute_force(spark, rng):
    left = generate_keyed_timestamps(rng, 500)
    right = generate_keyed_timestamps(rng, 40)
    dfs = [
        spark.createDataFrame(side, "k string, t timestamp_ntz")
        for side in (left, right)
    ]
    expected = [
        (key, time, any(k == key and abs(t - time) <= 3 * HOUR for k, t in right))
        for key, time in left
    ]
    assert_same_rows(
        flag_within_gap(*dfs, ["k"], "t", 3 * HOUR, "near").collect(), expected
    )


def test_flattening_overlapping_periods_preserves_as_of_values(spark, rng):
    periods = []
    for key in ["many"] * 300 + ["few"] * 25:
        start = rng.randrange(900)
        periods.append(
            (key, start, start + rng.choice([1, 1, 2, 2, 3, 5, 40]), rng.choice("abc"))
        )
    periods += [("many", 700, None, "open"), ("few", 10, None, "open")]

    def get_value_as_of(key, instant):
        active_periods = [
            (s, v)
            for k, s, e, v in periods
            if k == key and s <= instant and (e is None or instant < e)
        ]
        return max(active_periods)[1] if active_periods else None

    schema = "k string, period_start long, period_end long, v string"
    timeline_df = stage(
        flatten_periods(spark.createDataFrame(periods, schema), "k", "v")
    )
    lookups = [
        (key, instant) for key in ("many", "few", "none") for instant in range(-1, 1000)
    ]
    result_df = lookup_value_as_of(
        spark.createDataFrame(lookups, "k string, t long"), timeline_df, "k", "t", "v"
    )
    assert_same_rows(
        result_df.collect(), [(*lookup, get_value_as_of(*lookup)) for lookup in lookups]
    )
    for key, start, _, value in timeline_df.collect():
        assert get_value_as_of(key, start - 1) != value


@pytest.mark.parametrize("few", [1000, 60], ids=["walking", "leaping"])
def test_filter_min_interval_matches_greedy_selection(spark, rng, few):
    rows = [
        (key, time, tag)
        for key, time in generate_keyed_timestamps(rng, 150, hours=100)
        for tag in "xy"
    ]
    expected = defaultdict(list)
    for key, time, tag in sorted(rows, key=lambda row: row[1:]):
        if expected[key] and time < expected[key][-1][1] + 5 * HOUR:
            expected[key][-1][-1] += 1
        else:
            expected[key].append([key, time, tag, len(expected[key]) + 1, 0])
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, tag string")
    result_df = filter_min_interval(df, "k", ["t", "tag"], 5 * HOUR, few)
    assert_same_rows(
        result_df.collect(), [row for group in expected.values() for row in group]
    )


def test_connected_components_span_long_chains_across_arrow_batches(
    spark, rng, settings
):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": 64})
    nodes = rng.sample(range(-1000, 1000), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    ring = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), "a", "b"
    )
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(result_df.collect(), expected)
