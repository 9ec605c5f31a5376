"""Near-duplicate clustering with MinHash LSH banding and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket with several representatives becomes a star graph around its most central member (the hub), so the
   number of candidate pairs is linear in the bucket size rather than quadratic.
3. Candidate pairs are verified on their full shingle sets, and the verified edges form connected components.
4. A star misses the edges of *strays*: members that end up outside their hub's component. To recover those edges,
   strays are compared with the rest of their bucket in a block join with fixed-size tiles. Buckets with enough
   strays to fill a tile are first pruned of members that provably match no other component in the bucket, such as
   pages generated from the same template.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilocast.llm.batches import map_slices
from kilocast.llm.components import connected_components
from kilocast.llm.frames import (
    replicate_for_block_join,
    unique_column_name,
    sanitized_text,
    workspace,
)
from kilocast.llm.minhash import SHINGLE_POSTINGS_SCHEMA, SIGNATURE_SCHEMA, MinHash
from kilocast.sources.scratch import Materializer, materialize

TILE_MEMBERS = 256

_SKETCHES = ("nibbles", "parity")


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` per row.

    A null or wordless text has no shingles and matches nothing. A row with a null id also matches nothing; it gets
    a null component and is kept. Rows that share an id are one node of the graph. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    with workspace(documents.sparkSession) as store:
        signatures = store(map_slices(texts, minhash.sign, SIGNATURE_SCHEMA))
        is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        set_aggs = [
            F.any_value(name).alias(name)
            for name in ("n_shingles", "buckets", *_SKETCHES)
        ]
        sets = store(
            signatures.filter(is_matchable)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), *set_aggs)
        )
        roots = _cluster_shingle_sets(sets, texts, minhash, store)

        nodes = signatures.join(
            sets.select("digest", F.col("doc_id").alias("first")), "digest", "left"
        )
        nodes = nodes.withColumn(
            "first", F.when(is_matchable, F.col("first")).otherwise(F.col("doc_id"))
        )
        groups = _with_component(nodes, roots, "first", "component_id")
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize(
            groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, unchanged, and deduplicate rows on id and text."""
    duplicate_ids = (
        near_duplicate_groups(documents, minhash)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    row_num_col = unique_column_name(documents, "repeat")
    return (
        documents.join(
            duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
        )
        .withColumn(
            row_num_col,
            F.row_number().over(
                Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
            ),
        )
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )


def _cluster_shingle_sets(
    sets: DataFrame, texts: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Cluster the representatives of the distinct shingle sets and return their component roots."""
    members = _find_colliding_buckets(sets, store)
    # Candidate pairs are joined to their texts by id, so duplicate rows would make the joins fan out.
    texts = store(
        texts.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )
    spokes = _build_star_edges(members, store)
    roots = connected_components(
        _verify_candidate_pairs(spokes.select("doc_id", "hub"), texts, minhash), store
    )
    pruned_spokes = _prune_unmatchable_members(
        store(_assign_spoke_components(spokes.filter("size > 2"), roots)),
        sets,
        texts,
        minhash,
        store,
    )
    missed_edges = store(
        _verify_candidate_pairs(
            _stray_candidates(pruned_spokes, sets, minhash, store), texts, minhash
        )
    )
    return (
        roots
        if missed_edges.isEmpty()
        else connected_components(roots.union(missed_edges), store)
    )


def _find_colliding_buckets(sets: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of all non-singleton buckets, with the bucket ``size`` and the member's ``centrality``.

    Centrality is the summed size of a member's buckets. The original of many edited copies falls in the largest
    bucket of every band, so it scores highest.
    """
    entries = sets.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = store(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    return store(entries.join(sizes, "bucket").withColumn("centrality", centrality))


def _build_star_edges(members: DataFrame, store: Materializer) -> DataFrame:
    """Pair each bucket's most central member, the ``hub``, with every other member of the bucket."""
    hubs = store(
        members.groupBy("bucket").agg(
            F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("hub")
        )
    )
    return store(
        members.join(hubs, "bucket").filter("doc_id != hub").drop("centrality")
    )


def _assign_spoke_components(spokes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each spoke's ``component``, and set ``is_stray`` where it differs from the hub's component."""
    labeled = _with_component(
        _with_component(spokes, roots, "doc_id", "component"), roots, "hub", "home"
    )
    return labeled.selectExpr(
        "bucket", "size", "doc_id", "component", "component != home AS is_stray"
    )


def _prune_unmatchable_members(
    placed: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    store: Materializer,
) -> DataFrame:
    """In buckets with many strays, drop the members that cannot match a member of another component.

    A shingle is exclusive if it occurs in only one component of these buckets. If p of a member's n shingles are
    exclusive and another member has q exclusive shingles, their similarity is at most (n - p) / (n + q). Using the
    bucket's minimum q gives a bound that holds for all its members.
    """
    hot_buckets = store(
        placed.filter("is_stray")
        .groupBy("bucket")
        .count()
        .filter(F.col("count") >= TILE_MEMBERS)
    )
    if hot_buckets.isEmpty():
        return placed
    members = placed.join(hot_buckets, "bucket", "left_semi")
    member_texts = store(
        texts.join(members.select("doc_id", "component").distinct(), "doc_id")
    )
    members = members.join(
        sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id"
    )
    members = store(
        members.join(
            _count_exclusive_shingles(member_texts, minhash, store), "doc_id", "left"
        ).fillna({"p": 0})
    )
    with_bounds = members.join(
        store(members.groupBy("bucket").agg(F.min("p").alias("q"))), "bucket"
    )
    matchable = with_bounds.filter(
        F.expr("100 * (n - p)") >= minhash.threshold_percent * F.expr("n + q")
    )
    return store(
        placed.join(hot_buckets, "bucket", "left_anti").unionByName(
            matchable.select(*placed.columns)
        )
    )


def _count_exclusive_shingles(
    member_texts: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Return ``doc_id`` and ``p``, its number of shingles found in no other component. Zero counts are omitted."""
    postings = store(
        map_slices(member_texts, minhash.list_holders, SHINGLE_POSTINGS_SCHEMA)
    )
    shingles = postings.groupBy("shingle").agg(
        (F.min("lowest") != F.max("highest")).alias("is_shared")
    )
    exclusive = postings.filter(F.size("holders") > 0).join(
        store(shingles.filter("is_shared")), "shingle", "left_anti"
    )
    counts = (
        exclusive.select(F.explode("holders").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("p"))
    )
    # Exclude ids with several texts: their counts were summed, so they are not a valid bound for any single text.
    return counts.join(
        member_texts.groupBy("doc_id").count().filter("count > 1"),
        "doc_id",
        "left_anti",
    )


def _stray_candidates(
    placed: DataFrame, sets: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Pair each stray with the bucket members from other components that pass the sketch prefilter."""
    split_buckets = placed.groupBy("bucket").agg(
        F.count("*").alias("n_mates"),
        F.count_if("is_stray").alias("n_strays"),
        (F.min("component") != F.max("component")).alias("is_divided"),
    )
    split_buckets = store(split_buckets.filter("is_divided").drop("is_divided"))
    members = store(
        placed.join(split_buckets, "bucket").join(
            sets.select("doc_id", "n_shingles", *_SKETCHES), "doc_id"
        )
    )

    row_axis = "tile_row", F.ceil(F.col("n_strays") / TILE_MEMBERS)
    column_axis = "tile_column", F.ceil(F.col("n_mates") / TILE_MEMBERS)
    left = replicate_for_block_join(
        members.filter("is_stray"), "doc_id", row_axis, column_axis
    ).alias("stray")
    right = replicate_for_block_join(members, "doc_id", column_axis, row_axis).alias(
        "mate"
    )
    is_candidate = F.expr(
        "stray.component != mate.component AND (NOT mate.is_stray OR stray.doc_id < mate.doc_id)"
    )
    pairs = left.join(right, ["bucket", "tile_row", "tile_column"])
    return pairs.filter(is_candidate & minhash.may_link("stray", "mate")).select(
        "stray.doc_id", "mate.doc_id"
    )


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the distinct candidate pairs whose full shingle sets meet the similarity threshold.

    The joins shuffle texts because they are smaller than their shingle sets.
    """
    pairs = candidates.toDF("a", "b").select(
        F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")
    )
    pairs = (
        pairs.distinct()
        .join(texts.toDF("one", "text"), "one")
        .join(texts.toDF("other", "other_text"), "other")
    )
    return map_slices(
        pairs, partial(_filter_similar_pairs, minhash=minhash), "one long, other long"
    )


def _filter_similar_pairs(pairs: pa.RecordBatch, minhash: MinHash) -> dict:
    is_similar = pa.array(minhash.are_linked(pairs["text"], pairs["other_text"]))
    return {name: pairs[name].filter(is_similar) for name in ("one", "other")}


def _with_component(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    return df.join(roots.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
