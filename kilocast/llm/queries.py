"""Queries that run the corpus operators with production settings on full tables from a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``embeddings``, each as
``<name>.parquet``. Where an operator's output is large, the query returns digests of it instead.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.llm import near_duplicates
from kilocast.llm.chats import format_chats
from kilocast.llm.decontamination import contamination_report
from kilocast.llm.language import fit_language_model, with_language
from kilocast.llm.mixing import Mixture, Source, Weights, mix_sources
from kilocast.llm.quality import fit_quality_model, with_quality
from kilocast.llm.search import quantize_embeddings, top_inner_products
from kilocast.llm.sharding import assign_shards
from kilocast.llm.token_files import read_token_files, write_token_files
from kilocast.llm.vocabularies import read_vocabulary
from kilocast.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_RANKS_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2
N_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
VECTOR_SCALE = 256
QUERY_EVERY = 50
N_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``. The table may be a single file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture of 1.5 times the corpus, cycling source weights through 3, 1 and 2, with at most two epochs."""

    def cycle_weights(sources: Sequence[Source]) -> Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(documents, cycle_weights, MIX_BUDGET, MAX_EPOCHS)


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, token count and checksum."""
    path = (create_scratch_folder(spark, "tokens") / "corpus").path
    tokenizer = read_vocabulary(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across 24 shards of nearly equal byte size.

    ``law`` names the balancing strategy. With this strategy, adding a shard moves every boundary, so
    ``grown_shard`` is null.
    """
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(documents, N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with their training spans, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, by inner product of the quantized vectors."""
    vectors = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), VECTOR_SCALE
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, N_NEIGHBOURS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or edited copy of a benchmark item, and which item."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mixture samples from each document, and the first slot they appear in."""
    usage = standard_mixture(read_table(spark, data_dir, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of the third marked ``held_out`` are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return with_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
