"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are both split into blocks, so neither is broadcast and each task processes one tile: a query
block paired with a candidate block. The task builds an inverted index of its candidates, scatter-adds the postings
into a dense score array per query, and selects the top k with a partial sort. Only k rows per query and tile reach
the final merge. Blocks are sized by entry count, so wide vectors need no more memory than narrow ones, and narrow
ones are replicated to few tiles.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilocast.llm.frames import replicate_for_block_join, workspace
from kilocast.sources.scratch import materialize

BLOCK_ENTRIES = 1 << 20

# A term's (row indices, weights). Row indices of None mean a dense column with one weight per row.
Postings = tuple[np.ndarray | None, np.ndarray]

_MAX_SCORE = 2**63 - 1
# Once a term occurs in this fraction of the rows, adding a dense column is faster than a scatter-add.
_DENSE_POSTINGS_THRESHOLD = 1 / 4


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each component x to ``floor(scale * x)``, returning sparse ``vec_id``, ``terms`` and ``weights``.

    Drops rows with a null id or ``embedding``, and rows with a component that is null, is not finite, or overflows
    64 bits after scaling. Vectors may be empty or differ in length; missing components are treated as zero.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: F.abs(x) < 2.0**63)
    entries = F.transform(
        scaled,
        lambda x, term: F.struct(term.alias("terms"), F.floor(x).alias("weights")),
    )
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_valid)
    sparse_df = valid_df.select(
        "vec_id",
        F.filter(entries, lambda entry: entry["weights"] != 0).alias("entries"),
    )
    return sparse_df.select("vec_id", "entries.terms", "entries.weights")


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs are sparse vectors with integer terms and weights. A candidate with the query's own id is skipped,
    one with no shared terms scores 0, and ties are broken by the smaller id. Scores are exact, but clamped to the
    64-bit range. Rows are deduplicated by id, keeping the greatest (terms, weights), and other columns are ignored.
    Rows with a null value or array element in the three columns, or with different numbers of terms and weights,
    are dropped. If either input is empty, so is the result.
    """
    if min(k, block_entries) < 1:
        raise ValueError("k and block_entries must be positive")
    with workspace(queries.sparkSession) as store:
        queries, candidates = store(_deduplicate_by_id(queries)), store(
            _deduplicate_by_id(candidates)
        )
        query_axis = "query_block", F.lit(_block_count(queries, block_entries))
        candidate_axis = "candidate_block", F.lit(
            _block_count(candidates, block_entries)
        )
        tile_keys = ["query_block", "candidate_block"]
        search = partial(_search_tile, k=k)
        tile_top_k = (
            replicate_for_block_join(queries, "vec_id", query_axis, candidate_axis)
            .groupBy(*tile_keys)
            .cogroup(
                replicate_for_block_join(
                    candidates, "vec_id", candidate_axis, query_axis
                ).groupBy(*tile_keys)
            )
            .applyInArrow(
                lambda left, right: search(left, right),
                "query_id long, vec_id long, score long",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
        return materialize(ranked.filter(F.col("rank") <= k))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.select(
        F.col("vec_id").cast("long"), "terms", F.col("weights").cast("array<long>")
    ).dropna()
    lengths = [
        F.size(values)
        for name in ("terms", "weights")
        for values in (name, F.array_compact(name))
    ]
    valid_df = valid_df.filter(F.least(*lengths) == F.greatest(*lengths))
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max(F.struct("terms", "weights")).alias("row"))
        .select("vec_id", "row.*")
    )


def _block_count(vectors: DataFrame, block_entries: int) -> int:
    """Return the number of blocks needed. Each id counts as an entry, so blocks of empty vectors stay bounded."""
    n_entries = vectors.agg(F.sum(F.size("terms") + 1)).first()[0]
    return math.ceil((n_entries or 1) / block_entries)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    postings, max_abs_weight = _build_inverted_index(candidates)
    query_ids, top_ids, top_scores = [], [], []
    for query in zip(queries["vec_id"], queries["terms"], queries["weights"]):
        query_id, terms, weights = (value.as_py() for value in query)
        scores = np.zeros(
            len(ids), _select_exact_dtype(max_abs_weight * sum(map(abs, weights)))
        )
        for term, weight in zip(terms, weights):
            if term in postings:
                _accumulate_scores(scores, postings[term], weight)
        if scores.dtype == object:
            scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        # Select k + 1 because the results may include the query itself.
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = top_indices[ids[top_indices] != query_id][:k]
        query_ids += [query_id] * len(top_indices)
        top_ids += ids[top_indices].tolist()
        top_scores += scores[top_indices].tolist()
    columns = {"query_id": query_ids, "vec_id": top_ids, "score": top_scores}
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def _select_exact_dtype(magnitude: int) -> type:
    """Return the fastest dtype that holds integers up to ``magnitude``, falling back to unbounded Python ints."""
    return (
        np.int32
        if magnitude < 2**31
        else np.int64 if magnitude <= _MAX_SCORE else object
    )


def _build_inverted_index(candidates: pa.Table) -> tuple[dict[int, Postings], int]:
    """Return the postings for each term and a positive upper bound on the absolute weights."""
    term_lists = candidates["terms"].combine_chunks()
    terms = term_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(term_lists).to_numpy()
    weights = candidates["weights"].combine_chunks().flatten().to_numpy()
    max_abs_weight = max(int(weights.max(initial=1)), -int(weights.min(initial=0)))
    weights = weights.astype(_select_exact_dtype(min(max_abs_weight, _MAX_SCORE)))

    def build_postings(entry_indices: np.ndarray) -> Postings:
        term_rows = row_indices[entry_indices]
        if (
            len(term_rows) < _DENSE_POSTINGS_THRESHOLD * len(candidates)
            or not np.diff(term_rows).all()
        ):
            return term_rows, weights[entry_indices]
        dense_weights = np.zeros(len(candidates), weights.dtype)
        dense_weights[term_rows] = weights[entry_indices]
        return None, dense_weights

    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    return (
        dict(
            zip(unique_terms.tolist(), map(build_postings, np.split(order, starts[1:])))
        ),
        max_abs_weight,
    )


def _accumulate_scores(
    scores: np.ndarray, postings: Postings, query_weight: int
) -> None:
    row_indices, weights = postings
    contributions = weights.astype(scores.dtype, copy=False) * query_weight
    if row_indices is None:
        scores += contributions
    else:
        np.add.at(scores, row_indices, contributions)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, best first, breaking ties by the lower index."""
    indices = np.arange(len(scores))
    if len(scores) > k:
        kth_score = np.partition(scores, -k)[-k]
        indices = np.concatenate(
            [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
        )[:k]
    return indices[np.argsort(-scores[indices], kind="stable")]
