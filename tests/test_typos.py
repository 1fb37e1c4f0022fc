"""Tests for finding name pairs at edit distance 1 across block sizes. All names are synthetic."""

import random
import string
from functools import partial
from itertools import combinations, product

import pytest

from tests.by_hand import is_one_edit_apart
from tests.support import assert_rows_equal, export, work_done
from wattshed.matching.names import find_model_typos
from wattshed.operators import typos
from wattshed.operators.joins import salt_hot_keys
from wattshed.sources.tables import create_local_df

SCHEMA = "key long, g string, text string"
LOW_THRESHOLD_SALTING = partial(salt_hot_keys, rows_per_salt=50)


@pytest.mark.parametrize(
    "overrides",
    [{}, {"SMALL_BLOCK_CHARACTERS": 0}, {"salt_hot_keys": LOW_THRESHOLD_SALTING}],
    ids=["mixed", "large", "hot"],
)
def test_finds_single_edits_at_every_position_and_length(
    spark, as_if_large, monkeypatch, overrides
):
    for name, value in overrides.items():
        monkeypatch.setattr(typos, name, value)
    texts = {
        "".join(letters)
        for length in range(6)
        for letters in product("a🚗", repeat=length)
    }
    texts |= {f"Long Range Edition {number}" for number in range(120)}
    # Repeated characters put the same pair in both small and large blocks.
    texts |= {"z" * length for length in range(24)}
    texts |= {
        text
        for number in range(100, 200)
        for text in (f"{number}{'z' * 10}", f"{'z' * 15}{number}")
    }
    for base in (string.ascii_letters[:length] for length in range(18)):
        texts |= {
            base,
            *[
                base[:i] + "é" + base[i + skip :]
                for i in range(len(base) + 1)
                for skip in (0, 1)
            ],
        }
    rows = [(key, "g", text) for key, text in enumerate(sorted(texts))]
    expected = [
        (a[0], b[0]) for a, b in combinations(rows, 2) if is_one_edit_apart(a[2], b[2])
    ]
    pairs_df = typos.find_one_edit_pairs(
        create_local_df(spark, rows, SCHEMA), "key", "g", "text"
    )
    assert_rows_equal(pairs_df.select("a.key", "b.key"), expected)


def test_ignores_null_and_blank_names_and_counts_duplicate_rows(spark):
    rows = [
        (1, "A", "One"),
        (1, "A", "One"),
        (1, "A", "Other"),
        (2, "A", "Once"),
        (None, "A", "Ones"),
        (3, "B", "On"),
    ]
    rows += [
        (4, None, "x"),
        (5, None, "y"),
        (6, "A", None),
        (7, "A", ""),
        (8, "A", " "),
        (9, "A", "x"),
    ]
    raw_df = export(
        spark, *[dict(zip(("row_id", "brand", "model"), row)) for row in rows]
    )
    assert_rows_equal(find_model_typos(raw_df), [("A", "Once", "One", 1, 2)])


def test_shuffled_row_count_does_not_scale_with_name_length(spark):
    rng = random.Random(0)
    names = [
        "".join(rng.choices(string.ascii_letters, k=30 + number % 8))
        for number in range(500)
    ]
    raw_df = export(spark, *[{"model": name} for name in (*names, names[0] + "!")])
    with work_done(spark) as metrics:
        assert_rows_equal(
            find_model_typos(raw_df), [("Alpha", names[0], names[0] + "!", 1, 1)]
        )
    assert metrics["shuffled"] < 6 * len(names)


def test_skewed_block_is_split_across_partitions_and_rows(spark, monkeypatch):
    monkeypatch.setattr(typos, "salt_hot_keys", LOW_THRESHOLD_SALTING)
    texts_df = create_local_df(
        spark,
        [(key, "g", f"Long Range Edition {key:03}") for key in range(800)],
        SCHEMA,
    )
    blocks_df = typos._build_blocks(texts_df, "g", "text").selectExpr(
        "spark_partition_id() AS task", "size(rows) AS size"
    )
    partition_counts = blocks_df.groupBy("task", "size").count().collect()
    assert sum(row["count"] for row in partition_counts) == 800
    assert all(row.size == 1 and row["count"] < 200 for row in partition_counts)
