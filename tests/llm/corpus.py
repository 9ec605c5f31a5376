"""Helpers for building small synthetic test corpora."""

import random

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.sources.literal import create_local_df
from tests.support import assert_same_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' output or intermediate columns, in varying case, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "size shard Slot score key position RANGE row repeat bucket secrets lang_pred kept component_id part a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "12345 !!!",
    "Ünï  cödé   x 日本語 😀 İß é.\n\n end ",
    "it's  x's,y.\x00 <|endoftext|> z",
]


def table(spark, columns, rows):
    return create_local_df(spark, rows, StructType.fromDDL(columns))


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return table(spark, DOCUMENTS_SCHEMA, list(rows))


def make_documents_from_texts(spark, texts):
    return documents(spark, enumerate(texts))


def with_clashing_columns(rows):
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def words(
    seed,
    n,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ter",
        "un",
        "sho",
        "pa",
        "vi",
        "dra",
        "el",
        "qu",
        "zo",
    ),
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def generate_text(seed, n, **options):
    return " ".join(words(seed, n, **options))


def replace_words(text, positions, prefix="x"):
    """Return the text with the words at the given positions replaced by `<prefix><position>`."""
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def collect_by_id(rows, key="doc_id"):
    return {row[key]: row for row in rows.collect()}


def assert_matches_corpus_sql(rows, sql, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "conversations", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql).to_arrow_table()
    assert len(expected) > 0, "the input gives the comparison nothing to check"
    assert_same_table(rows.toArrow(), expected)
