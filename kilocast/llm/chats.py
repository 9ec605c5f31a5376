"""Render chat logs as training text, dropping the partial snapshots that loggers save after every turn.

A rolling hash assigns a 128-bit fingerprint to every prefix of every conversation. A conversation whose fingerprint
matches a proper prefix is a snapshot of a longer conversation, and an anti-join removes it before rendering.
No Python runs on executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilocast.operators.running import with_prefix_sums
from kilocast.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 1024

_HASH_HALVES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role``, the role, ``after_role``, the text, then ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate conversations, drop those that are a prefix of another, and render the rest with ``template``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns. Returns ``conv_id``, ``part``,
    ``n_copies``, ``n_turns``, ``text`` and ``trained_spans``: the end-exclusive code point ranges of the trained
    role's texts, including their end markers. Each conversation is split into one row per ``turns_per_part`` turns,
    starting at part 0, to bound row and task size.

    Among identical conversations the smallest id is kept, and ``n_copies`` counts all of them. Turn numbers are used
    only for ordering: nulls sort last, and ties are broken by role and text. Duplicate rows count once, a null role
    becomes ``unknown`` and a null text becomes empty. Rows with a null ``conv_id`` are dropped. Long turns are never
    truncated, and empty input produces empty output.
    """
    numbered_df = _number_turns(turns_df, turns_per_part)
    numbered_df = materialize(
        numbered_df.withColumn("part", F.expr(f"position DIV {turns_per_part:d}"))
    )
    last_part = F.expr(f"(n_turns - 1) DIV {turns_per_part:d}")
    parts_df = _find_maximal_conversations(numbered_df).select(
        "conv_id", F.explode(F.sequence(F.lit(0), last_part)).alias("part"), "n_copies"
    )
    return _render_turns(numbered_df.join(parts_df, ["conv_id", "part"]), template)


def _number_turns(turns_df: DataFrame, turns_per_block: int) -> DataFrame:
    """Deduplicate turns and assign each a zero-based ``position`` within its conversation."""
    block = F.coalesce(F.floor(F.col("turn") / turns_per_block), F.lit(2**63 - 1))
    cleaned_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        block.alias("block"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    numbered_df = with_prefix_sums(
        cleaned_df.distinct(), {"position": F.lit(1)}, ["conv_id"], "block", sort_keys
    )
    return numbered_df.select("conv_id", "position", "role", "text")


def _find_maximal_conversations(numbered_df: DataFrame) -> DataFrame:
    """Return one ``conv_id`` for each distinct conversation that is not a proper prefix of another."""
    # A prefix hash is the sum of its turn hashes. Each turn hash includes the position, so the sum is order-sensitive.
    turn_hashes = [
        F.xxhash64(F.lit(half), "position", "role", "text")
        .cast("decimal(20, 0)")
        .alias(f"turn_{half}")
        for half in _HASH_HALVES
    ]
    hashed_df = numbered_df.select("conv_id", "part", "position", *turn_hashes)
    hash_cols = {half: F.col(f"turn_{half}") for half in _HASH_HALVES}
    prefixes_df = with_prefix_sums(
        hashed_df, hash_cols, ["conv_id"], "part", ["position"]
    ).filter("position > 0")
    conversations_df = hashed_df.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        *(F.sum(hash_col).alias(half) for half, hash_col in hash_cols.items()),
    )
    key_cols = ["n_turns", *_HASH_HALVES]
    deduped_df = conversations_df.groupBy(*key_cols).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return deduped_df.join(
        prefixes_df.select("position", *_HASH_HALVES).toDF(*key_cols).distinct(),
        key_cols,
        "left_anti",
    )


def _render_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    body = F.concat("text", F.lit(template.after_text))
    rendered = F.concat(
        F.lit(template.before_role), "role", F.lit(template.after_role), body
    )
    end_offset = F.sum(F.length(rendered)).over(
        Window.partitionBy("conv_id", "part").orderBy("position")
    )
    span = F.struct((F.col("end") - F.length(body)).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", rendered.alias("rendered")))
    )
    return (
        turns_df.withColumn("end", end_offset)
        .groupBy("conv_id", "part", "n_copies")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns["rendered"], "").alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == template.trained_role, span))
            ).alias("trained_spans"),
        )
    )
