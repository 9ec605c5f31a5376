"""Pipeline from raw documents to training shards: language ID, deduplication, decontamination, mixing and sharding.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kilocast.llm.decontamination import drop_contaminated
from kilocast.llm.frames import workspace
from kilocast.llm.language import fit_language_model, filter_by_language_confidence
from kilocast.llm.near_duplicates import drop_near_duplicates
from kilocast.llm.queries import N_SHARDS, read_table, standard_mixture
from kilocast.llm.sharding import assign_shards
from kilocast.sources.folder import Folder, commit, get_latest_commit
from kilocast.sources.scratch import materialize

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages.

    Drops texts that are null, empty, contain no letters or match no known language. A row's ``lang`` may be null,
    but if all labels are null there are no known languages and the result is empty. Duplicate rows are kept or
    dropped together.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Exact duplicate rows are kept once. Rows with no id or no words are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mixture.

    Null is treated as a separate source, texts with no words are never sampled, and duplicate rows count as one
    document.
    """
    return standard_mixture(docs).select_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot`` on every row, including duplicates and null texts."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as materializer:
        for _, stage in upstream_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``work_dir`` so that a rerun skips completed stages.

    A stage is committed only after its output is fully written. Each work directory is tied to one data directory,
    whose tables must not change.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = Folder(spark, work_dir) / name
        checkpoint = get_latest_commit(folder) or commit(
            folder, "stage", None, partial(_write_stage, stage, docs, sf_dir)
        )
        if checkpoint.notes["data_dir"] != sf_dir:
            raise ValueError(
                f"{work_dir} holds the stages of {checkpoint.notes['data_dir']}; take a new work folder"
            )
        log.info(
            "%s turned %d rows into %d",
            name,
            checkpoint.notes["rows_in"],
            checkpoint.notes["rows_out"],
        )
        docs = spark.read.parquet(checkpoint.folder.path)
    return docs


def stage_counts(spark: SparkSession, work_dir: str) -> dict[str, tuple[int, int]]:
    """Return the input and output row counts of each stage completed by ``run_resumable``, in pipeline order."""
    commits = {
        name: get_latest_commit(Folder(spark, work_dir) / name) for name, _ in STAGES
    }
    return {
        name: (latest.notes["rows_in"], latest.notes["rows_out"])
        for name, latest in commits.items()
        if latest
    }


def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, path: str) -> dict:
    spark = docs.sparkSession
    with workspace(spark):
        stage(spark, docs, sf_dir).write.parquet(path)
    return {
        "data_dir": sf_dir,
        "rows_in": docs.count(),
        "rows_out": spark.read.parquet(path).count(),
    }
