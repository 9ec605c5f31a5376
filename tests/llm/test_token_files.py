import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kilocast.llm import queries, varbyte, vocabularies
from kilocast.llm.token_files import read_token_files, write_token_files
from kilocast.llm.vocabularies import TextEncoder, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_from_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_data_dir, collect_rows


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return TextEncoder(definition)


def test_varbyte_stores_widths_in_control_bytes_and_values_in_data_bytes():
    control, data = varbyte.encode(np.array([1, 256, 65536, 2**24, 255]))
    assert control == bytes([0b11100100, 0])
    assert data == bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0])


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_varbyte_round_trip(values):
    assert (
        varbyte.decode(
            *varbyte.encode(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sa1é×  \u0085\x1c😀",
    "<|endoftext|>",
    "the",
    "'ll",
    "  ",
]


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_unicode_words_match_full_text_encoding(encoder, ids_of):
    text = " ".join(f"{char}the a{char}s {char * 3}" for char in map(chr, range(0x600)))
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


@pytest.mark.parametrize("max_bytes", [0, 5000, 1 << 20])
def test_hash_collisions_and_full_cache_do_not_change_token_ids(
    monkeypatch, definition, ids_of, max_bytes
):
    monkeypatch.setattr(vocabularies, "_SLOTS", 8)
    monkeypatch.setattr(vocabularies, "_MAX_REMEMBERED_BYTES", max_bytes)
    encoder = TextEncoder(definition)
    for text in (f"{generate_text(seed % 3, 200)} {seed}!" for seed in range(9)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_matches_added_token_inside_word(definition):
    tokenizer = Tokenizer.from_str(definition)
    text = "one xkalomix kalomi"
    tokenizer.add_tokens(["kalomi"])
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = read_vocabulary("word_bpe_49k.json")
    text = "Two words, then more.\nAnd  more"
    ids, _ = TextEncoder(definition).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, definition, ids_of):
    long_text = (generate_text(1, 500) + "\n") * 700
    rows = [
        (None, "no id"),
        (-5, "b"),
        (-5, "b"),
        (-5, "c"),
        *enumerate([*EDGE_CASE_TEXTS, long_text, "last"]),
    ]
    path, end_id = str(tmp_path / "tokens"), 70_000
    write_token_files(
        with_clashing_columns(documents(spark, rows[::-1])), path, definition, end_id
    )

    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = [[*ids_of(text), end_id] for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        list(map(len, expected))
    ).tolist()

    token_counts = Counter(token for ids in expected for token in ids)
    vocabulary = pq.read_table(f"{path}/vocabulary").sort_by("rank")
    assert vocabulary["token_id"].to_pylist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_files_are_sorted_by_doc_id_and_frequent_tokens_use_one_byte(
    spark, tmp_path, definition
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            make_documents_from_texts(
                spark, [generate_text(seed, 40) for seed in range(200)]
            ),
            str(tmp_path / "t"),
            definition,
            2,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    blocks = sorted(
        pq.read_table(tmp_path / "t/blocks").to_pylist(),
        key=lambda block: block["part"],
    )
    assert len({block["part"] for block in blocks}) > 1
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == list(
        range(200)
    )
    block_sizes = [sum(block["lengths"]) for block in blocks]
    assert [block["start"] for block in blocks] == [0, *np.cumsum(block_sizes)[:-1]]
    assert sum(len(block["data"]) for block in blocks) < 1.1 * sum(block_sizes)


@pytest.mark.parametrize("hot_id", [None, 300])
def test_skewed_doc_id_is_split_across_partitions_in_order(
    spark, tmp_path, definition, ids_of, hot_id
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(hot_id if n % 2 else n, generate_text(n, 12)) for n in range(600)]
    write_token_files(documents(session, rows), str(tmp_path), definition, end_id=2)

    doc_ids_per_block = pq.read_table(tmp_path / "blocks", columns=["doc_ids"])[
        "doc_ids"
    ].to_pylist()
    assert max(map(len, doc_ids_per_block)) < len(rows) / 4
    actual = sorted(
        read_token_files(session, str(tmp_path)).collect(), key=lambda row: row.start
    )
    rows.sort(key=lambda row: (row[0] is not None, *row))
    expected = [(doc_id, [*ids_of(text), 2]) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected


def test_empty_table_round_trip(spark, tmp_path, definition):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), definition, 2)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_token_file_index_matches_tokenizer_on_sample_data(spark, ids_of):
    data_dir = get_data_dir("sf0.001")
    expected = []
    offset = 0
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert collect_rows(queries.token_file_index(spark, data_dir)) == expected
