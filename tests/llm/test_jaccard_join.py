"""Test the Jaccard join against a brute-force all-pairs comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support import assert_rows_equal, read_rows, get_supplied_data_dir
from wattshed.llm import jaccard_join, minhash
from wattshed.llm.jaccard_join import drop_near_duplicates, compute_jaccard_classes
from wattshed.llm.key_filter import split_by_bloom_filter
from wattshed.llm.minhash import SimilarityConfig
from wattshed.llm.queries import similarity_classes
from wattshed.sources.tables import create_local_df


def brute_force_jaccard_classes(texts):
    words = [(text or "").lower().encode().split() for text in texts]
    shingle_sets = [
        {tuple(row[start : start + 5]) for start in range(max(1, len(row) - 4))}
        for row in words
    ]
    classes, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if 5 * intersection_size >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted((classes[a], classes[b]))
            classes = [low if class_id == high else class_id for class_id in classes]
    return [
        (index, class_id, degrees[index], classes.count(class_id))
        for index, class_id in enumerate(classes)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_matches_brute_force_on_multi_tile_cluster_chain_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(4)
    cluster = [
        apply_random_edits(prose(1, 150), rng.randint(0, 5), rng) for _ in range(200)
    ]
    chain = [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    at_threshold = [" ".join(prose(3, 60).split()[:length]) for length in (54, 44, 35)]
    long_texts = [
        apply_random_edits(prose(4, 40_000), n_edits, rng) for n_edits in (0, 30)
    ]
    texts = [
        *cluster,
        *chain,
        *at_threshold,
        *long_texts,
        *EDGE_CASE_TEXTS,
        cluster[0].upper(),
        *map(prose, range(9, 40), [30] * 31),
    ]
    rng.shuffle(texts)
    assert collect_sorted(
        compute_jaccard_classes(documents(spark, texts), block_nodes=16)
    ) == brute_force_jaccard_classes(texts)


def test_deduplicating_dense_clusters_matches_brute_force(spark, as_if_large):
    rng = random.Random(6)
    words = prose(1, 190).split()
    first, bridge, second = (
        " ".join(words[start : start + 160]) for start in (0, 15, 30)
    )
    cluster_texts = [
        f"{text} x{index}" for text in (first, second) for index in range(50)
    ]
    borderline_texts = [
        apply_random_edits(first, rng.randint(3, 6), rng) for _ in range(60)
    ]
    texts = [
        *cluster_texts,
        *borderline_texts,
        *[f"{text} end" for text in borderline_texts[:20]],
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    representative_ids = sorted(
        {
            class_id
            for _, class_id, _, _ in brute_force_jaccard_classes([*texts, bridge])
        }
    )
    assert len(representative_ids) < len(
        {class_id for _, class_id, _, _ in brute_force_jaccard_classes(texts)}
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*texts, bridge]), block_nodes=8
    )
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == representative_ids


def test_deduplicating_dense_cluster_assigns_each_text_to_two_tiles(spark, monkeypatch):
    original_prune = jaccard_join._prune
    assignment_counts = []

    def prune_spy(tile_assignments, similarity):
        assignment_counts.append(tile_assignments.count())
        return original_prune(tile_assignments, similarity)

    monkeypatch.setattr(jaccard_join, "_prune", prune_spy)
    texts = [f"{prose(1, 400)} x{index}" for index in range(600)]
    assert drop_near_duplicates(documents(spark, texts), block_nodes=20).collect() == [
        (0, texts[0])
    ]
    assert sum(assignment_counts) == 2 * len(texts)


def test_matches_brute_force_on_supplied_documents(spark):
    data_dir = get_supplied_data_dir("sf0.001")
    texts = [row["text"] for row in read_rows(data_dir, "documents")]
    assert collect_sorted(
        similarity_classes(spark, data_dir)
    ) == brute_force_jaccard_classes(texts)


def test_pruning_thresholds_match_posterior_and_bound_false_negatives():
    similarity = SimilarityConfig()
    false_negative_bound = 0
    grid = np.linspace(0, 1, 200_001)
    for hash_range, min_matches in similarity.pruning_steps():
        n_hashes = hash_range.stop
        for matches, should_keep in ((min_matches - 1, False), (min_matches, True)):
            density = grid**matches * (1 - grid) ** (n_hashes - matches)
            assert (
                density[grid >= 0.8].sum() / density.sum() >= similarity.tolerance
            ) == should_keep
        false_negative_bound += sum(
            math.comb(n_hashes, hits) * 0.8**hits * 0.2 ** (n_hashes - hits)
            for hits in range(min_matches)
        )
    assert false_negative_bound < 1e-6


def test_prunes_low_similarity_candidates_using_signatures_only():
    texts = [f"{prose(0, 100)} {prose(seed, 70)}" for seed in range(1, 80)]
    shingle_sets = [
        minhash.hash_shingles(text, 5) for text in [*texts, texts[0] + " end"]
    ]
    signatures = minhash.compute_signatures(shingle_sets, 160)
    pair_mask = np.triu(np.ones((80, 80), bool), 1)
    assert len(minhash.find_candidate_pairs(signatures, pair_mask, 5, [])[0]) > 100
    assert list(
        zip(
            *minhash.find_candidate_pairs(
                signatures, pair_mask, 5, SimilarityConfig().pruning_steps()
            )
        )
    ) == [(0, 79)]


def test_signature_matches_have_binomial_mean_and_variance():
    shingle_sets = [
        minhash.hash_shingles(prose(seed, n_words)[:-1], 5)
        for seed in range(1500)
        for n_words in (104, 84)
    ]
    signatures = minhash.compute_signatures(shingle_sets, 160)
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (matches.mean(), matches.var()) == (
        pytest.approx(128, abs=0.5),
        pytest.approx(25.6, rel=0.12),
    )


def test_keeps_one_row_per_class_with_null_keys_duplicate_keys_and_column_collisions(
    spark,
):
    a, b, c, d = (prose(seed, 80) for seed in range(4))
    rows = [
        (1, a),
        (1, a),
        (2, a + " end"),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (None, d),
        (7, None),
        (8, ""),
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string").withColumns(
        {"id": lit(5), "_fingerprint": lit(6)}
    )
    expected = [(1, a), (2, b), (None, c), (None, d), (7, None)]
    assert_rows_equal(drop_near_duplicates(docs), [(*row, 5, 6) for row in expected])


def test_empty_input_returns_no_classes(spark):
    assert compute_jaccard_classes(documents(spark, [])).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    candidates_df, unmatched_df = split_by_bloom_filter(df, col("key"), keys_df)
    assert keys_df.subtract(candidates_df).count() == 0
    assert candidates_df.count() == 50_000 - unmatched_df.count() < 5050
