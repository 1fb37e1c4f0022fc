"""Test Pfair mixing against a sequential slot-by-slot simulation."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import collect_sorted, get_physical_plan
from tests.support import settings, get_supplied_data_dir
from wattshed.llm.deadlines import schedule_by_halving
from wattshed.llm.mixing import mix_sources
from wattshed.llm.pfair import PfairScheduler
from wattshed.llm.queries import mixing_schedule
from wattshed.sources.tables import create_local_df


def make_corpus(spark, sizes):
    return create_local_df(
        spark, enumerate(Counter(sizes).elements()), "doc_id long, source string"
    )


def collect_mix(rows):
    mix = sorted((row for row in rows if row.in_mix), key=lambda row: row.position)
    assert [row.position for row in mix] == list(range(len(mix)))
    assert all(row.release <= row.slot < row.deadline for row in mix)
    return mix


def assert_quota_error_below_one_block(sources, weights):
    allocated = Counter()
    for n_slots, source in enumerate(sources, 1):
        allocated[source] += 1
        assert all(
            abs(allocated[name] - weight * n_slots) < 1 - 1e-9
            for name, weight in weights.items()
        )


def simulate_schedule(weights, block_counts):
    allocated, order = Counter(), []
    while True:
        released = [
            name
            for name, weight in weights.items()
            if math.floor(allocated[name] / weight) <= len(order)
        ]
        name = min(
            released,
            key=lambda name: (math.ceil((allocated[name] + 1) / weights[name]), name),
        )
        if allocated[name] == block_counts[name]:
            return order
        allocated[name] += 1
        order.append(name)


@pytest.mark.parametrize(
    ("percents", "block_rows"),
    [
        ({"a": 50, **dict.fromkeys("bcdefghijk", 5)}, 1),
        ({"a": 61, "b": 23, "c": 13, "d": 3}, 3),
    ],
)
def test_order_is_earliest_deadline_first(spark, percents, block_rows):
    sizes = {
        name: 45 * block_rows * percent + 7 for name, percent in percents.items()
    } | {"a": 10_000}
    weights = {name: Fraction(percent, 100) for name, percent in percents.items()}
    rows = mix_sources(
        make_corpus(spark, sizes), weights, block_rows=block_rows
    ).collect()
    order = simulate_schedule(
        weights, {name: size // block_rows for name, size in sizes.items()}
    )
    assert [row.source for row in collect_mix(rows)] == [
        name for name in order for _ in range(block_rows)
    ]
    assert len(rows) == sum(sizes.values()) and len(order) > 3600
    assert_quota_error_below_one_block(order, weights)


@pytest.mark.parametrize("seed", range(6))
def test_independent_frames_match_sequential_schedule(spark, seed):
    rng = random.Random(seed)
    shares = [
        rng.randint(1, 4 ** rng.randint(1, 5) * 10 ** (seed // 4 * 13))
        for _ in range(1 + 4 * seed)
    ]
    weights = {lane: Fraction(share, sum(shares)) for lane, share in enumerate(shares)}
    order = simulate_schedule(
        weights, {lane: math.ceil(1500 * weight) for lane, weight in weights.items()}
    )
    expected = [
        (lane, order[:slot].count(lane), slot) for slot, lane in enumerate(order)
    ]
    assert (
        collect_sorted(
            PfairScheduler(shares).schedule(spark, len(order), frame_slots=7), "slot"
        )
        == expected
    )


def test_quota_error_is_below_one_block_for_coprime_and_tiny_weights(spark):
    shares = {"a": 7001, "b": 2003, "c": 1002, "tiny": 1}
    mix = collect_mix(
        mix_sources(
            make_corpus(spark, {name: 2 * share for name, share in shares.items()}),
            shares,
        ).collect()
    )
    assert len(mix) == 2 * 10_007
    assert_quota_error_below_one_block(
        [row.source for row in mix],
        {name: share / 10_007 for name, share in shares.items()},
    )


def test_texts_are_shuffled_once(spark, as_if_large):
    mixed_df = mix_sources(
        make_corpus(spark, {"a": 30, "b": 10}).withColumn("body", F.hex("doc_id"))
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        mixed_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*body#", plan)) == 1


def test_default_weights_downsample_dominant_source_and_exhaust_others(
    spark, as_if_large
):
    docs = make_corpus(spark, {"hot": 6400, "a": 400, "b": 400, None: 100, "tiny": 4})
    rows = collect_sorted(mix_sources(docs))
    mix = collect_mix(rows)
    source_counts = Counter(row.source for row in mix)
    assert source_counts == pytest.approx(
        {"hot": 7304 * 80 / 132, "a": 400, "b": 400, None: 100, "tiny": 3},
        rel=0.02,
        abs=1,
    )
    assert_quota_error_below_one_block(
        [row.source for row in mix], {row.source: row.weight for row in mix}
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert collect_sorted(mix_sources(docs.repartition(5))) == rows


def test_many_small_sources_interleave_evenly_with_one_large_source(spark):
    docs = make_corpus(
        spark, {"large": 100, **{f"s{index}": 1 for index in range(100)}}
    )
    mix = collect_mix(mix_sources(docs, smoothing=1, max_lanes=1).collect())
    assert len(mix) == 200
    assert_quota_error_below_one_block(
        [row.source == "large" for row in mix], {True: 0.5, False: 0.5}
    )


def test_preserves_per_source_weights_with_over_1000_sources(spark):
    shares = {f"s{index}": 2 + index % 3 for index in range(1100)} | {"bulk": 1}
    sizes = dict.fromkeys(shares, 2) | {"bulk": 3000}
    total = sum(shares.values())
    rows = mix_sources(make_corpus(spark, sizes), shares).collect()
    assert len(rows) == sum(sizes.values())
    assert all(row.weight == pytest.approx(shares[row.source] / total) for row in rows)
    order = [row.source for row in collect_mix(rows)]
    assert len(order) > len(shares)
    assert_quota_error_below_one_block(
        order, {name: share / total for name, share in shares.items()}
    )


def test_halving_matches_sequential_schedule_across_slices(spark):
    rng = random.Random(0)
    shares = [rng.randint(1, 4 ** rng.randint(1, 6)) for _ in range(40)]
    weights = {lane: Fraction(share, sum(shares)) for lane, share in enumerate(shares)}
    order = simulate_schedule(
        weights, {lane: math.ceil(1500 * weight) for lane, weight in weights.items()}
    )
    expected = [
        (lane, order[:slot].count(lane), slot) for slot, lane in enumerate(order)
    ]
    lanes_df = create_local_df(spark, enumerate(shares), "lane long, share long")
    assert (
        collect_sorted(
            schedule_by_halving(lanes_df, sum(shares), len(order), slice_rows=300),
            "slot",
        )
        == expected
    )


def test_handles_unweighted_sources_edge_case_keys_column_collisions_and_empty_input(
    spark,
):
    rows = [(None, "a"), (None, "a"), (1, None), (1, None), (2, "other")]
    docs = create_local_df(spark, rows, "doc_id long, source string").withColumns(
        {"slot": lit("x"), "_lane": lit(3)}
    )
    mixed_rows = mix_sources(docs, {"a": 1, None: 1, "absent": 5}).collect()
    assert [(row.source, row._lane) for row in collect_mix(mixed_rows)] == [
        ("a", 3),
        (None, 3),
    ] * 2
    assert [
        (row.weight, row.position, row.in_mix)
        for row in mixed_rows
        if row.source == "other"
    ] == [(0, None, False)]
    assert mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs, {"a": 0})


def test_schedules_supplied_documents_with_native_plan(spark):
    schedule_df = mixing_schedule(spark, get_supplied_data_dir("sf0.001"))
    assert len(collect_mix(schedule_df.collect())) == 200
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|text", get_physical_plan(schedule_df)
    )
