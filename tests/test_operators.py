"""Compare the generic operators with brute-force results on data skewed towards one key or point."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    spark_partition_id,
    when,
)

from tests.by_hand import is_one_edit_apart, compute_pareto_tiers
from tests.support import assert_rows_equal, settings, tuples
from wattshed.operators.components import connected_components
from wattshed.operators.dominance import pareto_tiers
from wattshed.operators.joins import (
    SALT,
    fits_broadcast,
    skew_aware_join,
    salt_hot_keys,
)
from wattshed.operators.neighbours import find_cross_group_neighbours
from wattshed.operators.ordered import (
    as_of_join,
    exact_quantiles,
    number_rows,
    add_running_totals,
)
from wattshed.operators.sampling import sample_per_group
from wattshed.operators.typos import find_one_edit_pairs
from wattshed.sources.scratch import materialize
from wattshed.sources.tables import create_local_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng():
    return random.Random(0)


def _make_skewed_df(spark):
    key = (
        when(col("id") % 2 == 0, 7)
        .when(col("id") % 1001 != 1, col("id") % 1000)
        .cast("int")
    )
    return spark.range(400_000, numPartitions=8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    skewed_df = _make_skewed_df(spark)
    lookup_df = spark.range(900).select(
        (col("id") % 600).alias("key"), col("id").alias("value")
    )
    salted = skew_aware_join(skewed_df, lookup_df, ["key"], how)
    plain = skewed_df.join(lookup_df, "key", how)
    assert_rows_equal(
        salted.groupBy(*salted.columns).count(),
        tuples(plain.groupBy(*plain.columns).count()),
    )


def test_salting_splits_duplicate_rows_and_replicates_only_hot_lookup_keys(spark):
    salted_df, lookup_df, join_keys = salt_hot_keys(
        _make_skewed_df(spark), spark.range(10).toDF("key"), ["key"]
    )
    assert join_keys == ["key", SALT]
    assert (
        salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] <= 75_000
    )
    assert lookup_df.filter("key != 7").count() == 9


def test_skew_join_splits_hot_key_from_single_input_partition(spark):
    df = spark.range(400_001, numPartitions=1).withColumn("key", least("id", lit(7)))
    joined = skew_aware_join(df, spark.range(10).toDF("key"), ["key"])
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 160_000
    )


def test_skew_join_splits_duplicate_rows_across_partitions(spark):
    size_configs = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    with settings(spark, {f"spark.sql.adaptive.{name}": 1000 for name in size_configs}):
        duplicates_df = spark.range(400_000, numPartitions=8).select(
            least("id", lit(7)).alias("key")
        )
        joined = skew_aware_join(duplicates_df, spark.range(10).toDF("key"), ["key"])
        assert (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
            <= 100_000
        )


def test_salted_join_preserves_predicate_pushdown(spark, tmp_path, capsys):
    _make_skewed_df(spark).withColumn(
        "range_km", monotonically_increasing_id()
    ).write.parquet(str(tmp_path / "rows"))
    joined = skew_aware_join(
        spark.read.parquet(str(tmp_path / "rows")), spark.range(10).toDF("key"), ["key"]
    )
    joined.filter("range_km > 600").explain("formatted")
    plan = capsys.readouterr().out
    assert SALT in plan and "GreaterThan(range_km,600)" in plan


def test_fits_broadcast_uses_uncompressed_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert fits_broadcast(spark.range(100).withColumn("text", lit("x")))
        assert not fits_broadcast(
            spark.range(100).withColumn("text", repeat(lit("x"), 20_000))
        )


def test_row_numbers_are_consecutive_across_partitions(spark, rng):
    values = rng.sample(range(-(10**15), 10**15), 3000)
    numbered = number_rows(
        create_local_df(spark, zip(values), "value long").repartition(5),
        ["value"],
        "n",
        after=2**40,
    )
    assert_rows_equal(
        numbered,
        [(value, 2**40 + rank) for rank, value in enumerate(sorted(values), 1)],
    )


def test_running_values_carry_across_partitions(spark, rng):
    groups = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [
        (
            rng.choice(groups),
            step,
            rng.randrange(9),
            step if rng.random() < 0.005 else None,
        )
        for step in range(3000)
    ]
    expected = []
    totals = Counter()
    last_non_null = {}
    for row in rows:
        totals[row[0]] += row[2]
        expected.append((*row, totals[row[0]], last_non_null.get(row[0])))
        if row[3] is not None:
            last_non_null[row[0]] = row[3]
    df = create_local_df(spark, rows, "g string, step int, amount int, mark int")
    actual = add_running_totals(
        df,
        ["g"],
        ["step"],
        totals={"total": col("amount")},
        previous={"last": col("mark")},
    )
    assert_rows_equal(actual, expected)


def test_exact_quantiles(spark, rng):
    groups = {
        name: sorted(float(rng.randrange(500)) for _ in range(size))
        for name, size in {"a": 1, "b": 4, None: 999}.items()
    }
    df = create_local_df(
        spark,
        [(name, x) for name, values in groups.items() for x in [*values, None]],
        "g string, x double",
    )
    expected = [
        (name, *[xs[math.ceil(len(xs) * p / 100) - 1] for p in (25, 100)])
        for name, xs in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(df, ["g"], "x", {"low": 25, "top": 100}), expected
    )


def test_as_of_join_matches_latest_state_at_or_before_event(spark, rng):
    events, states = (
        [(rng.choice("aaab"), rng.randrange(200), n) for n in range(size)]
        for size in (600, 90)
    )
    expected = [
        (
            key,
            time,
            event,
            max(
                [(t, n) for k, t, n in states if k == key and t <= time],
                default=(0, None),
            )[1],
        )
        for key, time, event in events
    ]
    events = create_local_df(spark, events, "key string, time int, event int")
    assert_rows_equal(
        as_of_join(
            events,
            create_local_df(spark, states, "key string, time int, state int"),
            ["key"],
            "time",
        ),
        expected,
    )


def test_stratified_sample_meets_quotas_regardless_of_partitioning(spark):
    population_df = spark.range(5003).select(
        when(col("id") < 3, "few").otherwise("many").alias("g"), "id"
    )

    def collect_sample(df):
        return sorted(
            tuples(
                sample_per_group(
                    df, "g", "id", lambda size: greatest(floor(size / 10), lit(5))
                )
            )
        )

    sample = collect_sample(population_df)
    assert Counter(row[0] for row in sample) == {"few": 3, "many": 500}
    assert [row[-1] for row in sample] == [1, 2, 3, *range(1, 501)]
    assert (
        collect_sample(population_df.repartition(3).sortWithinPartitions(desc("id")))
        == sample
    )


@pytest.mark.parametrize("edges_per_task", [0, 300, 10_000])
def test_connected_components_of_chain_star_and_pair_graphs(spark, edges_per_task):
    groups = [range(600), range(1000, 3000), range(5000, 5002), range(-9, -6)]
    edges = [(a, a + 1) for group in (groups[0], *groups[2:]) for a in group[:-1]]
    edges += [(2000, leaf) for leaf in groups[1]]
    nodes_by_component = defaultdict(list)
    for node, component in tuples(
        connected_components(
            create_local_df(spark, edges, "a long, b long"), edges_per_task
        )
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(map(list, groups))


def test_one_edit_pairs_across_lengths_and_chunk_boundaries(spark, rng):
    texts = {"".join(rng.choices("ab🚗", k=rng.randrange(5))) for _ in range(80)}
    for length in (62, 63, 64, 65, 127, 128, 129, 300):
        base = "".join(rng.choices("ab🚗", k=length))
        positions = {
            pos
            for pos in (0, 62, 63, 64, 65, 127, 128, length - 1, length)
            if pos <= length
        }
        texts |= {
            base,
            *[
                base[:p] + inserted + base[p + num_deleted :]
                for p in positions
                for inserted, num_deleted in (("é", 0), ("é", 1), ("", 1))
            ],
        }
    rows = [
        (key, "g" if key % 9 else "h", text) for key, text in enumerate(sorted(texts))
    ]
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_one_edit_apart(a[2], b[2])
    ]
    pairs = find_one_edit_pairs(
        create_local_df(spark, rows, "key long, g string, text string"),
        "key",
        "g",
        "text",
    )
    assert_rows_equal(pairs.select("a.key", "b.key"), expected)


def test_pareto_tiers(spark, rng):
    points = [
        (rng.randrange(20), rng.randrange(8), rng.randrange(12) / 2) for _ in range(700)
    ]
    actual = pareto_tiers(
        create_local_df(spark, points, "a int, b int, c double"),
        "a",
        "b",
        "c",
        max_grade=19,
        tiers=4,
    )
    assert_rows_equal(
        actual,
        [(*point, tier) for point, tier in compute_pareto_tiers(points, 4).items()],
    )


POINT_GENERATORS = {
    "mixed": lambda rng, n: (rng.choice("abcde"), rng.random(), rng.random()),
    "grid with copies": lambda rng, n: (
        rng.choice("aaab"),
        *(rng.choices(range(9), k=2) if n % 3 else [4, 4]),
    ),
    "groups far apart": lambda rng, n: (
        "abc"[n % 3],
        n % 3 * 100 + rng.random(),
        rng.random(),
    ),
    "three rivals in all": lambda rng, n: (
        "b" if n < 3 else "a",
        rng.random(),
        rng.random(),
    ),
    "no rivals": lambda rng, n: ("a", rng.random(), rng.random()),
}


@pytest.mark.parametrize(
    ("shape", "max_depth"),
    [*[(shape, 16) for shape in POINT_GENERATORS], ("grid with copies", 1)],
)
def test_nearest_neighbours_are_exact(spark, rng, monkeypatch, shape, max_depth):
    monkeypatch.setattr("wattshed.operators.neighbours.MAX_DEPTH", max_depth)
    rows = [(n * 7 - 50, *POINT_GENERATORS[shape](rng, n)) for n in range(1500)]
    expected = []
    for key, group, x, y in rows:
        candidates = sorted(
            (math.sqrt((x - a) ** 2 + (y - b) ** 2), other_key)
            for other_key, g, a, b in rows
            if g != group
        )
        expected += [
            (key, rank, other_key, distance)
            for rank, (distance, other_key) in enumerate(candidates[:5], 1)
        ]
    df = create_local_df(spark, rows, "key long, g string, x double, y double")
    assert_rows_equal(
        find_cross_group_neighbours(
            df, "key", "g", ["x", "y"], 5, cell_sizes=(50, 100)
        ),
        expected,
    )


def test_nearest_neighbours_materialize_points_in_blocks(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        "wattshed.operators.neighbours.materialize", materialize_and_count
    )
    points_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS key", "id % 2 AS g", "id AS x"
    )
    actual = find_cross_group_neighbours(points_df, "key", "g", ["x"], 1)
    assert sorted(tuples(actual)) == [
        (key, 1, abs(key - 1), 1.0) for key in range(20_000)
    ]
    assert sum(row_counts) < 1_000


def test_nearest_neighbours_with_coincident_points_and_duplicate_rows(spark):
    df = spark.range(150_000, numPartitions=3).selectExpr(
        "id AS key", "id % 2 AS g", "greatest(id, 140000) AS x"
    )
    actual = find_cross_group_neighbours(
        df.union(df.filter("key = 149999")), "key", "g", ["x"], 2
    )
    coincident_counts = (
        actual.filter("key <= 140000")
        .groupBy("position", "neighbour", "distance")
        .count()
    )
    assert_rows_equal(
        coincident_counts,
        [
            (1, 0, 0.0, 70_000),
            (2, 2, 0.0, 70_000),
            (1, 1, 0.0, 70_001),
            (2, 3, 0.0, 70_001),
        ],
    )
    assert_rows_equal(
        actual.filter("key = 149999"),
        [(149_999, 1, 149_998, 1.0), (149_999, 2, 149_996, 3.0)] * 2,
    )
