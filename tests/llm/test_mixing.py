import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kilocast.llm import queries
from kilocast.llm.mixing import capped_targets, mix_sources, source_schedule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_data_dir, get_query_plan, collect_rows


def allocate_capped_targets(sizes, weights, total):
    capped = set()
    while True:
        remaining = total - sum(2 * sizes[name] for name in capped)
        uncapped_weight = sum(weights[name] for name in sizes.keys() - capped)
        targets = {
            name: (
                2 * sizes[name]
                if name in capped
                else remaining * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        over_cap = {name for name in sizes if targets[name] > 2 * sizes[name]}
        if not over_cap:
            return targets
        capped |= over_cap


def count_tokens(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@given(st.lists(st.tuples(st.integers(0, 50), st.integers(1, 5))), st.integers(0, 500))
def test_single_pass_targets_match_iterative_redistribution(sources, total):
    sizes, weights = (
        {name: source[i] for name, source in enumerate(sources)} for i in (0, 1)
    )
    expected = allocate_capped_targets(sizes, weights, Fraction(total))
    assert capped_targets(sizes, weights, Fraction(total), 2) == expected


def test_every_schedule_prefix_preserves_source_proportions(spark):
    n_blocks = [3000, 0, 1, 1200, 799]
    slots, sources, blocks = np.array(
        collect_rows(source_schedule(spark, n_blocks), "slot", "source_no", "block")
    ).T
    assert slots.tolist() == list(range(5000))
    for source, expected_count in enumerate(n_blocks):
        assert blocks[sources == source].tolist() == list(range(expected_count))
        assert (
            np.abs(
                np.cumsum(sources == source) - (slots + 1) * expected_count / 5000
            ).max()
            < 5
        )


def test_blocks_are_full_and_pieces_cover_documents_contiguously(spark):
    corpus_df = documents(
        spark, [(n, "w " * (1 + n % 23), None, "aab"[n % 3]) for n in range(300)]
    )
    options = {"weights": {"a": 1, "b": 1}, "budget": 1.2, "block_words": 16}
    pieces = mix_sources(corpus_df, **options).pieces
    assert "SinglePartition" not in get_query_plan(pieces)
    pieces = sorted(pieces.collect())
    block_sizes = Counter()
    words_read = Counter()
    sources_by_slot = defaultdict(set)
    doc_order = defaultdict(list)
    for piece in pieces:
        assert (piece.offset, piece.first_word) == (
            block_sizes[piece.slot],
            words_read[piece.doc_id, piece.epoch],
        )
        block_sizes[piece.slot] += piece.n_words
        words_read[piece.doc_id, piece.epoch] += piece.n_words
        sources_by_slot[piece.slot].add(piece.source)
        doc_order[piece.source, piece.epoch].append(piece.doc_id)
    assert sorted(block_sizes) == list(range(len(block_sizes))) and all(
        len(sources) == 1 for sources in sources_by_slot.values()
    )
    assert sum(size != 16 for size in block_sizes.values()) <= 2
    assert (
        sum(n_words != 1 + doc_id % 23 for (doc_id, _), n_words in words_read.items())
        <= 2
    )
    assert (
        sorted(doc_order["b", 0]) != doc_order["b", 0]
        and doc_order["b", 0][:20] != doc_order["b", 1][:20]
    )
    assert (
        sorted(mix_sources(corpus_df.repartition(5), **options).pieces.collect())
        == pieces
    )


def test_block_text_matches_piece_word_ranges(spark):
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        **{n: generate_text(n, n).replace("a ", "a\t\n") for n in range(10, 40)},
    }
    texts[None] = " no\x0bid\x0c"
    rows = [
        (doc_id, text, None, None if (doc_id or 0) % 3 else "a")
        for doc_id, text in texts.items()
    ]
    corpus_df = with_clashing_columns(documents(spark, rows + rows[:12]))
    mixture = mix_sources(corpus_df, {"a": 1, None: 1}, budget=1.5, block_words=16)

    def get_piece_text(piece):
        text = texts[piece.doc_id]
        word_matches = list(re.finditer(r"[^\x20\x09-\x0D]+", text))[
            piece.first_word :
        ][: piece.n_words]
        return text[word_matches[0].start() : word_matches[-1].end()]

    expected = []
    for slot, slot_pieces in groupby(
        sorted(mixture.pieces.collect()), lambda piece: piece.slot
    ):
        slot_pieces = list(slot_pieces)
        n_words = sum(piece.n_words for piece in slot_pieces)
        doc_ids = [piece.doc_id for piece in slot_pieces]
        expected.append(
            (
                slot,
                slot_pieces[0].source,
                n_words,
                doc_ids,
                "|".join(map(get_piece_text, slot_pieces)),
            )
        )
    assert (
        len(expected) > 50
        and sorted(map(tuple, mixture.blocks(corpus_df, "|").collect())) == expected
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [
        *((doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, "two words", None, "a")] * 2,
        (20, "w " * 1_000_000, None, "a"),
        (21, "not wanted", None, "unweighted"),
        (22, "", None, "wordless"),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows))
    mixture = mix_sources(
        corpus_df, {None: 1, "a": 1, "wordless": 5, "absent": 1}, budget=3
    )
    expected_usage = {
        doc_id: 0 if source == "unweighted" else 2 * count_tokens(text)
        for doc_id, text, _, source in rows
    }
    assert Counter(collect_rows(mixture.usage(), "doc_id", "taken")) == Counter(
        expected_usage.items()
    )
    selected_df = mixture.select_documents(corpus_df)
    assert selected_df.columns == corpus_df.columns
    assert Counter(row.doc_id for row in selected_df.collect()) == {
        doc_id: 2 for doc_id in expected_usage if expected_usage[doc_id]
    }
    assert sum(
        count_tokens(block.text) for block in mixture.blocks(corpus_df).collect()
    ) == sum(expected_usage.values())


def test_texts_are_shuffled_only_once(spark):
    corpus_df = queries.read_table(
        spark.newSession(), get_data_dir("sf0.001"), "documents"
    )
    corpus_df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(
        queries.standard_mixture(corpus_df).select_documents(corpus_df)
    )
    assert len(re.findall(r"\) Exchange\nInput.*(?:row|first)#", plan)) == 1


def test_empty_input_returns_empty_mixture(spark):
    corpus_df = documents(spark, [])
    mixture = queries.standard_mixture(corpus_df)
    assert (
        mixture.usage().collect()
        == mixture.pieces.collect()
        == mixture.blocks(corpus_df).collect()
        == []
    )


def test_every_sample_source_meets_its_target(spark):
    data_dir = get_data_dir("sf0.01")
    sizes = Counter()
    usage_by_source = Counter()
    docs_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    for row in docs_by_id.values():
        sizes[row["source"]] += count_tokens(row["text"])
    targets = allocate_capped_targets(
        sizes, dict(zip(sorted(sizes), cycle((3, 1, 2)))), 1.5 * sizes.total()
    )
    rows = queries.source_mixture(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    for row in rows:
        expected = (
            count_tokens(docs_by_id[row.doc_id]["text"]),
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.size,
            row.source_size,
            row.target,
        ) == expected and 0 <= row.taken <= 2 * row.size
        usage_by_source[row.source] += row.taken
    assert usage_by_source == pytest.approx(targets, abs=0.5)
