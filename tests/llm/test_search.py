import math
import random

import pytest

from kilocast.llm import queries, queries_sql
from kilocast.llm.search import quantize_embeddings, top_inner_products
from tests.llm.corpus import assert_matches_corpus_sql, table, with_clashing_columns
from tests.support import get_data_dir, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SPARSE_VECTORS_SCHEMA = "vec_id long, terms array<int>, weights array<long>"


def search_by_brute_force(vectors, k):
    quantized = {
        vec_id: [math.floor(4 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id, query in sorted(quantized.items()):
        scores = {
            vec_id: sum(x * y for x, y in zip(query, candidate))
            for vec_id, candidate in quantized.items()
            if vec_id != query_id
        }
        scores = {
            vec_id: max(min(score, 2**63 - 1), 1 - 2**63)
            for vec_id, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return results


@pytest.mark.parametrize("block_entries", [7, 30, 1000])
def test_matches_brute_force_with_ties_for_any_block_size(spark, block_entries):
    rng = random.Random(0)
    vectors = {
        vec_id: rng.choices([0.0, 0.0, 0.1, -0.3, 0.5], k=rng.randint(0, 6))
        for vec_id in range(-10, 60)
    }
    quantized_df = quantize_embeddings(
        table(spark, EMBEDDINGS_SCHEMA, list(vectors.items())), 4
    )
    assert collect_rows(
        top_inner_products(quantized_df, quantized_df, 5, block_entries)
    ) == search_by_brute_force(vectors, 5)


def test_skips_invalid_vectors_and_scores_large_vectors_exactly(spark):
    valid_vectors = {
        1: [1.0, -2.0],
        2: [-1.0] * 20_000,
        3: [2.0**50 + 0.25, 1.0],
        4: [2.0**40, 0.0],
    }
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = with_clashing_columns(
        table(
            spark,
            EMBEDDINGS_SCHEMA,
            [*valid_vectors.items(), (1, valid_vectors[1]), *invalid_rows],
        )
    )
    quantized_df = with_clashing_columns(quantize_embeddings(embeddings_df, 4))
    assert collect_rows(
        top_inner_products(quantized_df, quantized_df, 5)
    ) == search_by_brute_force(valid_vectors, 5)


@pytest.mark.parametrize("largest_weight", [3, 2**14, 2**29])
def test_sums_rare_common_and_duplicate_terms_for_any_weight_range(
    spark, largest_weight
):
    rng = random.Random(largest_weight)
    terms_by_id = {
        vec_id: [0, *rng.choices([1, 1, 1, *range(2, 40)], k=6)] for vec_id in range(60)
    }
    rows = [
        (vec_id, terms, [rng.randint(-largest_weight, largest_weight) for _ in terms])
        for vec_id, terms in terms_by_id.items()
    ]
    dense_vectors = {
        vec_id: [
            sum(weight for term, weight in zip(terms, weights) if term == dim) / 4
            for dim in range(40)
        ]
        for vec_id, terms, weights in rows
    }
    sparse_df = table(spark, SPARSE_VECTORS_SCHEMA, rows)
    assert collect_rows(
        top_inner_products(sparse_df, sparse_df, 5)
    ) == search_by_brute_force(dense_vectors, 5)


def test_skips_malformed_sparse_rows(spark):
    malformed_rows = [
        (3, [0, None], [1, 1]),
        (4, [0], [None]),
        (5, [0, 1], [9]),
        (6, None, [1]),
        (0, [0], [9, 9]),
    ]
    sparse_df = table(
        spark, SPARSE_VECTORS_SCHEMA, [(1, [0], [2]), (2, [0], [3]), *malformed_rows]
    )
    assert collect_rows(top_inner_products(sparse_df, sparse_df, 5)) == [
        (1, 1, 2, 6),
        (2, 1, 1, 6),
    ]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    empty_df, single_df = (
        quantize_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows), 4)
        for rows in ([], [(1, [1.0])])
    )
    assert [
        top_inner_products(*inputs, 5).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_nearest_vectors_matches_sql_on_sample_data(spark):
    data_dir = get_data_dir("sf0.1")
    assert_matches_corpus_sql(
        queries.nearest_vectors(spark, data_dir),
        queries_sql.NEAREST_VECTORS_SQL,
        data_dir,
    )
