"""Tests for benchmark decontamination. The benchmark items and their edited copies are synthetic."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from kilocast.llm import queries
from kilocast.llm.alignment import local_alignment_scores
from kilocast.llm.decontamination import (
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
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

ITEMS_SCHEMA = "item_id long, text string"


def align_naively(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def test_alignment_matches_naive_smith_waterman():
    rng = np.random.default_rng(0)
    items = rng.integers(4, size=(100, 12))
    passages = rng.integers(4, size=(100, 30))
    assert local_alignment_scores(items, passages).tolist() == list(
        map(align_naively, items, passages)
    )


def test_edited_copy_scores_match_all_pairs_alignment(spark):
    items = [generate_text(seed, 40) for seed in range(3)]
    item_words = items[0].split()
    copies = [
        items[0],
        ", ".join(item_words).upper(),
        replace_words(items[0], range(3, 40, 5)),
        " ".join(word for i, word in enumerate(item_words) if i % 7),
        " ".join(
            f"{word} extra" if i % 4 == 0 else word for i, word in enumerate(item_words)
        ),
        " ".join(item_words[24:] + item_words[:24]),
        " ".join(item_words[:10]),
        " ".join(reversed(item_words)),
        f"{items[1]}\n{items[2]}",
    ]
    texts = [
        f"{generate_text(10 + i, 37 * i)} {copy} {generate_text(30 + i, 200)}"
        for i, copy in enumerate(copies)
    ]
    expected_scores = {
        (doc_id, item_id): align_naively(tokenize_words(item), tokenize_words(text))
        / 80
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    matches = benchmark_matches(
        make_documents_from_texts(spark, texts),
        table(spark, ITEMS_SCHEMA, list(enumerate(items))),
    )
    matches = collect_rows(matches, "doc_id", "item_id", "score")
    assert matches == [
        (*pair, pytest.approx(score))
        for pair, score in expected_scores.items()
        if score >= 13 / 40
    ]
    assert [doc_id for doc_id, *_ in matches] == [0, 1, 2, 3, 4, 5, 8, 8]


def test_flags_repeated_leaks_but_not_shared_templates(spark):
    template = "which of the following is the best answer"
    items = [(seed, f"{template} {generate_text(seed, 25)}") for seed in range(50)]
    texts = [replace_words(items[7][1], range(0, 33, 6))] * 300 + [
        f"{template} {generate_text(seed, 60)}" for seed in range(100, 400)
    ]
    report_df = contamination_report(
        make_documents_from_texts(spark, texts), table(spark, ITEMS_SCHEMA, items)
    )
    assert collect_rows(report_df, "doc_id", "item_id") == [
        (doc_id, 7 if doc_id < 300 else None) for doc_id in range(600)
    ]


def test_copy_matches_all_item_variants_with_shared_seeds(spark):
    problem = generate_text(1, 40)
    items = [
        (item_id, replace_words(problem, [20], f"n{item_id}x")) for item_id in range(40)
    ]
    texts = [
        f"{generate_text(2, 500)} {replace_words(problem, [20], 'other')} {generate_text(3, 500)}",
        generate_text(4, 500),
    ]
    matches_df = benchmark_matches(
        make_documents_from_texts(spark, texts), table(spark, ITEMS_SCHEMA, items)
    )
    assert collect_rows(matches_df, "doc_id", "item_id", "score") == [
        (0, item_id, 38.5 / 40) for item_id in range(40)
    ]


def test_shared_seed_matches_only_the_copied_item(spark):
    items = [
        (seed, f"{generate_text(100, 6)} {generate_text(seed, 30)}")
        for seed in range(40)
    ]
    # The only intact trigrams are in the prefix, which all items share and which is too short to match on its own.
    texts = [replace_words(text, range(6, 36, 3)) for _, text in items]
    matches_df = benchmark_matches(
        make_documents_from_texts(spark, [*texts, generate_text(101, 20_000)]),
        table(spark, ITEMS_SCHEMA, items),
    )
    assert collect_rows(matches_df, "doc_id", "item_id") == [
        (seed, seed) for seed in range(40)
    ]


@pytest.mark.parametrize("n_other_words", [0, 50_000])
def test_common_word_item_matches_after_any_single_edit_regardless_of_corpus_size(
    spark, n_other_words
):
    numbers = [str(number) for number in range(16)]
    item = " ".join(numbers)
    copies = [replace_words(item, [position]) for position in range(16)]
    filler_texts = [
        f"{number} " * (n_other_words // 16 + i) for i, number in enumerate(numbers)
    ]
    matches_df = benchmark_matches(
        make_documents_from_texts(spark, [*copies, *filler_texts]),
        table(spark, ITEMS_SCHEMA, [(1, item)]),
    )
    assert collect_rows(matches_df, "doc_id", "item_id") == [
        (doc_id, 1) for doc_id in range(16)
    ]


def test_handles_edge_case_documents_and_items(spark):
    long_item = words(1, 1000)
    item = generate_text(2, 30)
    short_item = "five words make this item"
    items = [
        (1, " ".join(long_item)),
        (3, item),
        (2, item),
        (2, item),
        (None, short_item),
    ]
    items += [(4, None), (5, ""), (6, "one")]
    contaminated_rows = [
        (10, " ".join(long_item[500:513])),
        (11, f"{generate_text(3, 300_000)} {item}"),
        *[(None, f"so {short_item}!")] * 2,
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "five words make that item"),
        (10, " ".join(long_item[500:512])),
    ]
    corpus_df = with_clashing_columns(
        documents(spark, [*contaminated_rows, *clean_rows])
    )
    benchmark_df = with_clashing_columns(table(spark, ITEMS_SCHEMA, items))
    report = collect_rows(contamination_report(corpus_df, benchmark_df))
    assert [row[:4] for row in report if row[1]] == [
        *[(None, True, 1, None)] * 2,
        (10, True, 1, 1),
        (11, True, 2, 2),
    ]
    assert [row[1:] for row in report if not row[1]] == [(False, 0, None, 0.0)] * len(
        clean_rows
    )
    assert collect_rows(drop_contaminated(corpus_df, benchmark_df)) == collect_rows(
        with_clashing_columns(documents(spark, clean_rows))
    )


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    text = generate_text(1, 30)
    assert (
        contamination_report(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, text)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_from_texts(spark, [text]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_flags_exactly_the_sample_documents_containing_an_item(spark):
    data_dir = get_data_dir("sf0.01")
    items, texts = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("benchmark", "documents")
    )
    items = [" ".join(tokenize_words(row["text"])) for row in items]
    texts = {row["doc_id"]: " ".join(tokenize_words(row["text"])) for row in texts}
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_rows(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
