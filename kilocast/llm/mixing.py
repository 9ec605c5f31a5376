"""Mix sources to target weights, interleaved so that any contiguous slice also has the right proportions.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count.
The schedule maps a golden-ratio low-discrepancy sequence through the sources' cumulative weights, and a source's
n-th slot gets its n-th block. Planning shuffles only ids and counts, and a skewed source is spread over many tasks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.llm.frames import bisect_right, document_key
from kilocast.operators.running import with_prefix_sums
from kilocast.sources.literal import create_local_df
from kilocast.sources.scratch import materialize

BLOCK_WORDS = 2048
MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITE_SPACE = " \t\n\v\f\r"
_PLAN_SCHEMA = (
    "source string, source_no int, source_size long, target double, quota long"
)
_DOCUMENTS_PER_SORT = 100_000


@dataclass(frozen=True)
class Mixture:
    """A mixing plan: which document segments are sampled, and in what order.

    Attributes:
        documents: ``key``, ``doc_id``, ``source``, ``size`` in words, ``source_size`` and the source's ``target``.
        pieces: one row per sampled segment. A segment is ``n_words`` words of document ``key``, starting at
            ``first_word``. It is placed at word ``offset`` of the block at ``slot``, in its source's ``epoch``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the number of words ``taken``, including repeats, and the ``first_slot`` used."""
        usage_stats = self.pieces.groupBy("key").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(usage_stats, "key", "left").fillna({"taken": 0})

    def select_documents(self, documents: DataFrame) -> DataFrame:
        """Return the sampled ``documents`` unchanged, once for each time at least half of their words are sampled.

        Texts are never split, so a source can miss its target by half a document.
        """
        n_repeats = F.expr("int((2 * taken + size) DIV (2 * size))").alias("times")
        counts = self.usage().filter("taken > 0").select("key", n_repeats)
        keyed = documents.select(
            document_key(documents, "source").alias("key"), F.struct("*").alias("row")
        )
        return (
            keyed.dropDuplicates(["key"])
            .join(counts, "key")
            .select(F.inline(F.array_repeat("row", "times")))
        )

    def blocks(self, documents: DataFrame, separator: str = "\n\n") -> DataFrame:
        """Render the exact mixture as text: ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``text`` per block.

        Segments keep their internal whitespace and are joined by ``separator``. Duplicate rows count once, a long
        text is split into words only once however many blocks it spans, and an empty mixture returns no rows.
        """
        segment = F.struct("slot", "offset", "source", "first_word", "n_words")
        doc_segments = self.pieces.groupBy("key").agg(
            F.collect_list(segment).alias("pieces")
        )
        texts = documents.select(
            document_key(documents, "source").alias("key"), "text"
        ).dropDuplicates(["key"])
        words = F.regexp_extract_all(
            "text", F.lit(f"{_WORD_PATTERN}[{_WHITE_SPACE}]*"), 0
        )
        pieces = (
            texts.join(doc_segments, "key")
            .withColumn("words", words)
            .select("key.doc_id", "words", F.inline("pieces"))
        )
        segment_words = F.slice(
            "words", F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
        )
        text = F.rtrim(F.array_join(segment_words, ""), F.lit(_WHITE_SPACE))
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        # Materialize the segments so that a document's full word array is not copied alongside each of them.
        segments = materialize(
            pieces.select(
                "slot", "source", "offset", "doc_id", "n_words", text.alias("text")
            )
        )
        return segments.groupBy("slot", "source").agg(
            F.sum("n_words").alias("n_words"),
            sorted_segments["doc_id"].alias("doc_ids"),
            F.array_join(sorted_segments["text"], separator).alias("text"),
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the corpus word count, meeting each source's target to the nearest word.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources sorted by code
    point, nulls last. Sources without a weight are excluded. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed by weight. At most ``MAX_SOURCES`` sources are supported.

    A null source is treated as a separate source. Null or blank texts have size 0 and are never sampled. Rows are
    deduplicated on id, source and text, and null is a valid id. A long text spans several blocks, and empty input
    gives an empty mixture. Other columns are ignored, and the result is independent of row order and partitioning.
    """
    if budget < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_words must be positive"
        )
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    key = document_key(documents, "source").alias("key")
    source = F.col("source").cast("string")
    doc_sizes = materialize(
        documents.select(key, source, size.alias("size")).distinct()
    )

    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    sizes = {
        row.source: row.size
        for row in sorted(totals, key=lambda row: (row.source is None, row.source))
    }
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = capped_targets(
        sizes, weights, Fraction(budget) * sum(sizes.values()), max_epochs
    )
    plan = [
        (name, i, sizes[name], float(targets[name]), round(targets[name]))
        for i, name in enumerate(sizes)
    ]

    sources = F.broadcast(
        create_local_df(spark, plan, StructType.fromDDL(_PLAN_SCHEMA))
    )
    doc_plan = doc_sizes.join(
        sources, doc_sizes["source"].eqNullSafe(sources["source"])
    ).drop(sources["source"])
    blocks = _shuffled_blocks(
        doc_plan, max((row.n for row in totals), default=0), block_words, seed
    )
    slots = source_schedule(spark, [-(-quota // block_words) for *_, quota in plan])
    pieces = blocks.join(slots, ["source_no", "block"])
    return Mixture(
        doc_plan.select("key", "key.doc_id", "source", "size", "source_size", "target"),
        pieces.select(
            "slot",
            "offset",
            "key",
            "key.doc_id",
            "source",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, cap each source at ``max_epochs`` times its size, and redistribute the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    # Sources with the lowest size-to-weight ratio reach their cap first, so a single pass is enough.
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[name] = min(
            total * active_weights[name] / remaining_weight,
            Fraction(max_epochs * sizes[name]),
        )
        total = total - targets[name]
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def source_schedule(spark: SparkSession, n_blocks: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and that source's ``block`` number, given ``n_blocks`` per source.

    Slot i maps to the point i / phi modulo 1, where phi is the golden ratio. The points form a permutation of a grid
    with one cell per slot, so each source is spread evenly and gets exactly its number of slots.
    """
    n_slots = sum(n_blocks)
    point = (
        F.col("slot").cast("decimal(19, 0)")
        * _golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    )
    slots = spark.range(n_slots).toDF("slot").withColumn("point", point.cast("long"))
    slots = slots.select(
        "slot",
        bisect_right(list(accumulate(n_blocks)), "long", F.col("point")).alias(
            "source_no"
        ),
        F.expr(f"slot DIV {max(math.isqrt(n_slots), 1024)}").alias("stretch"),
    )
    return with_prefix_sums(
        slots, {"block": F.lit(1)}, ["source_no"], "stretch", ["slot"]
    ).drop("stretch")


def _golden_ratio_stride(n_slots: int) -> int:
    """Return a coprime stride near ``n_slots`` / phi. Small continued-fraction terms keep the spacing even."""

    def continued_fraction_cost(stride: int) -> float:
        a, b, term_sum = n_slots, stride, 0
        while b:
            a, b, term_sum = b, a % b, term_sum + a // b
        return term_sum if a == 1 else math.inf

    ideal = round(n_slots * (math.sqrt(5) - 1) / 2)
    return min(
        range(max(ideal - 100, 1), ideal + 101),
        key=lambda stride: (continued_fraction_cost(stride), abs(stride - ideal)),
    )


def _shuffled_blocks(
    doc_plan: DataFrame, max_docs_per_source: int, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source per epoch, truncate it at its quota, and return the document segments of each ``block``."""
    epochs = F.explode(F.sequence(F.lit(0), F.expr("int((quota - 1) DIV source_size)")))
    # Bucket by the hash's leading bits so each bucket is sorted separately. The bucket count does not affect results.
    bucket_bits = max((max_docs_per_source // _DOCUMENTS_PER_SORT).bit_length(), 8)
    bucketed = (
        doc_plan.filter("size > 0 AND quota > 0")
        .withColumn("epoch", epochs)
        .withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
        .withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    )
    spans = with_prefix_sums(
        bucketed,
        {"before": F.col("size")},
        ["source_no", "epoch"],
        "bucket",
        ["draw", "key"],
    )
    spans = spans.withColumn("start", F.expr("epoch * source_size + before")).filter(
        "start < quota"
    )
    spans = spans.withColumn("stop", F.expr("least(start + size, quota)"))
    block_ids = F.expr(
        f"sequence(start DIV {block_words:d}, (stop - 1) DIV {block_words:d})"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("start", block_start)
    stop = F.least("stop", block_start + block_words)
    return spans.withColumn("block", F.explode(block_ids)).withColumns(
        {
            "offset": start - block_start,
            "first_word": start - F.col("start"),
            "n_words": stop - start,
        }
    )
