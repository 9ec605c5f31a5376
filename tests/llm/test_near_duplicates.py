import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kilocast.llm import near_duplicates, queries
from kilocast.llm.components import connected_components
from kilocast.llm.frames import workspace
from kilocast.llm.minhash import MinHash
from kilocast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_documents_from_texts,
    generate_text,
    table,
    with_clashing_columns,
    words,
)
from tests.support import get_data_dir, collect_rows


def extract_shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def group_by_brute_force(texts):
    """Return the expected rows for a dict of texts keyed by ID, using all-pairs Jaccard similarity."""
    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize("n_words", [8, 44, 2004])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(n_words):
    minhash, estimates = MinHash(), []
    for seed in range(40):
        all_words = words(seed, n_words)
        prefix_words = all_words[: 4 + (n_words - 4) * 3 // 4]
        full_signature, prefix_signature = minhash.signatures(
            *minhash.shingle_sets(
                pa.array([" ".join(all_words), " ".join(prefix_words)])
            )
        )
        assert full_signature.all() and prefix_signature.all()
        estimates.append(np.mean(full_signature == prefix_signature))
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.02) and np.std(estimates) < 0.05
    )


def test_edge_cases_match_brute_force(spark):
    base_words = words(1, 104)
    long_text = generate_text(2, 200_000)
    on_threshold = " ".join(base_words[:79])
    below_threshold = generate_text(3, 78)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[
            "a b",
            "A\tB\n",
            "b a",
            "a b c d",
            "a b c d e",
            "É x",
            "é x",
            "a b",
            "w " * 9,
            "w " * 90,
            "w w w w",
        ],
        *[" ".join(base_words), on_threshold, generate_text(3, 104), below_threshold],
        *[
            long_text,
            replace_words(long_text, {5, 199_999}),
            long_text[:1000] + generate_text(4, 5000),
        ],
    ]
    groups_df = near_duplicate_groups(
        with_clashing_columns(make_documents_from_texts(spark, texts))
    )
    assert collect_rows(groups_df) == group_by_brute_force(dict(enumerate(texts)))


def test_finds_all_matches_in_oversized_buckets(spark, monkeypatch):
    """Cover many variants of one text, similar pairs that match only each other, and a chain of overlapping texts."""
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 16)
    rng = random.Random(0)
    base_text = generate_text(5, 150)
    chain_words = words(6, 400)
    variants = [
        replace_words(base_text, rng.sample(range(150), rng.randint(0, 7)), f"c{n}")
        for n in range(250)
    ]
    outliers = [
        replace_words(base_text, range(n % 20, 150, 30), f"o{n}") for n in range(60)
    ]
    outlier_variants = [
        replace_words(text, range(n % 20 + 7, 120, 30), f"p{n}")
        for n, text in enumerate(outliers)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts = [*variants, *outliers, *outlier_variants, *chain]
    rng.shuffle(texts)
    assert collect_rows(
        near_duplicate_groups(make_documents_from_texts(spark, texts))
    ) == group_by_brute_force(dict(enumerate(texts)))


def test_finds_pairs_that_do_not_match_the_bucket_hub(spark):
    """With a single bin, nearly all texts share one bucket, so comparing against its hub verifies at most one pair."""
    shared_text = generate_text(7, 300)
    minhash = MinHash(bands=1, bins_per_band=1)
    texts = [
        f"{shared_text} {generate_text(100 + n // 2, 100)} end{n}" for n in range(20)
    ]
    buckets = minhash.signatures(*minhash.shingle_sets(pa.array(texts))).ravel()
    assert (buckets[::2] == buckets[1::2]).all() and len(set(buckets)) < 8
    groups_df = near_duplicate_groups(make_documents_from_texts(spark, texts), minhash)
    assert collect_rows(groups_df) == group_by_brute_force(dict(enumerate(texts)))


@pytest.mark.parametrize("own_words", [50, 17])
def test_skips_pairwise_comparison_of_texts_that_only_share_a_passage(
    spark, monkeypatch, own_words
):
    """With 17 unique words each, the texts have a Jaccard similarity of 0.73. The first two are near duplicates."""
    compared_ids = set()
    original_fn = near_duplicates._stray_candidates

    def spy(members_df, *args):
        compared_ids.update(
            row.doc_id for row in members_df.filter("size > 16").collect()
        )
        return original_fn(members_df, *args)

    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 16)
    monkeypatch.setattr(near_duplicates, "_stray_candidates", spy)
    texts = [
        f"{generate_text(9, 100)} {generate_text(1000 + max(n, 1), own_words)} end{n}"
        for n in range(200)
    ]
    assert collect_rows(
        near_duplicate_groups(make_documents_from_texts(spark, texts))
    ) == group_by_brute_force(dict(enumerate(texts)))
    assert compared_ids == set()


@pytest.mark.parametrize("repeats_ids", [False, True])
def test_pruning_keeps_templated_duplicates_that_do_not_match_the_hub(
    spark, monkeypatch, repeats_ids
):
    """With a single bin, the hub is the last document in its bucket and has too many unique words to match."""
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 4)
    texts = {
        n: f"{generate_text(9, 100)} {generate_text(2000 + n, 2 + n)}"
        for n in range(60)
    }
    duplicate_rows = [
        (n, text) for n, text in texts.items() if repeats_ids and n % 5 == 0
    ]
    minhash = MinHash(bands=1, bins_per_band=1)
    groups_df = near_duplicate_groups(
        documents(spark, [*texts.items(), *duplicate_rows]), minhash
    )

    buckets = minhash.signatures(
        *minhash.shingle_sets(pa.array(texts.values()))
    ).ravel()
    texts_per_bucket = [
        {n: text for n, text in texts.items() if buckets[n] == bucket}
        for bucket in set(buckets)
    ]
    expected = sorted(
        row for bucket in texts_per_bucket for row in group_by_brute_force(bucket)
    )
    assert 15 < sum(not is_kept for *_, is_kept in expected) < 35
    assert collect_rows(groups_df.distinct()) == expected


def test_duplicate_rows_do_not_multiply_verified_pairs(spark, monkeypatch):
    pair_counts = []
    original_map_slices = near_duplicates.map_slices

    def spy(df, *args):
        if "other_text" in df.columns:
            pair_counts.append(df.count())
        return original_map_slices(df, *args)

    monkeypatch.setattr(near_duplicates, "map_slices", spy)
    text = generate_text(1, 100)
    groups_df = near_duplicate_groups(
        documents(spark, [(1, text), (2, replace_words(text, {50}))] * 100)
    )
    assert (
        collect_rows(groups_df, "doc_id", "component_id")
        == [(1, 1)] * 100 + [(2, 1)] * 100
    )
    assert sum(pair_counts) == 1


def test_keeps_one_row_per_group(spark):
    text = generate_text(8, 100)
    rows = [
        (4, text),
        (4, text),
        (9, replace_words(text, {3})),
        (None, text),
        (None, text),
        (1, None),
        (2, None),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "repeat") == [
        (None, "mine"),
        (1, "mine"),
        (2, "mine"),
        (4, "mine"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_converge_quickly_on_long_chains(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1064), 64)
    edges = [
        *zip(range(63), range(1, 64)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (500, 500),
        (1, 0),
    ]
    materialized_dfs = []
    with workspace(spark) as materialize:
        roots_df = connected_components(
            table(spark, "a long, b long", edges),
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
        assert collect_rows(roots_df) == [
            (node, node // 1000 * 1000) for node in [*range(1, 64), *range(1001, 1064)]
        ]
    assert len(materialized_dfs) <= 2 * 10


def test_sample_data_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    assert collect_rows(
        queries.near_duplicate_groups(spark, data_dir)
    ) == group_by_brute_force(texts)
