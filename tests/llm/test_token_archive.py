import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from scanmill.llm import corpus, queries
from scanmill.llm.rans import FrequencyTable
from scanmill.llm.token_archive import CorruptArchiveError, read_archive, write_archive
from scanmill.llm.tokens import Vocabulary, with_token_counts, with_token_ids
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|>. \u0301a",
    generate_text(1, 30_000),
    *(generate_text(seed, 40) for seed in range(30)),
]


def token_ids(
    texts: list[str | None], name: str = "word_bpe_49k.json", end_id: int = 2
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.fixture
def archive(spark, tmp_path) -> Path:
    write_archive(
        documents(spark, TEXTS).repartition(3),
        str(tmp_path),
        corpus.load_vocabulary(),
        block_tokens=500,
    )
    return tmp_path


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 6), max_size=300),
    st.integers(1, 9),
    st.sampled_from([0, 10**3, 10**15]),
)
def test_rans_encode_decode_round_trip(symbols, lanes, extra_symbol_count):
    symbols = np.array(symbols, np.uint16)
    table = FrequencyTable.from_counts(
        np.append(np.bincount(symbols, minlength=7), extra_symbol_count)
    )
    assert (
        table.decode(*table.encode(symbols, lanes), len(symbols)).tolist()
        == symbols.tolist()
    )


def test_encoded_size_is_within_one_percent_of_entropy():
    symbols = np.random.default_rng(1).zipf(1.3, 200_000) % 5000
    counts = np.bincount(symbols)
    states, words = FrequencyTable.from_counts(counts).encode(symbols, lanes=32)
    assert (
        8 * (states.nbytes + words.nbytes)
        < 1.01 * -np.log2(counts[symbols] / len(symbols)).sum()
    )


@pytest.mark.parametrize(
    "name, end_id, word_by_word",
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_token_ids_match_full_text_tokenization(spark, name, end_id, word_by_word):
    vocabulary = Vocabulary.load(name, end_id, word_by_word)
    result = by_id(
        with_token_counts(
            with_token_ids(documents(spark, TEXTS), vocabulary), vocabulary
        )
    )
    for doc_id, ids in enumerate(token_ids(TEXTS, name, end_id)):
        assert (result[doc_id].token_ids, result[doc_id].n_tokens) == (ids, len(ids))


def test_token_ids_match_reference_across_unicode_scripts(spark):
    words = [
        word
        for letter in map(chr, range(0x3100))
        if letter.isalpha()
        for word in (letter, f"a{letter}b")
    ]
    result = by_id(with_token_ids(documents(spark, words), corpus.load_vocabulary()))
    assert [result[doc_id].token_ids for doc_id in range(len(words))] == token_ids(
        words
    )


def test_word_by_word_mode_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError):
        Vocabulary.load("byte_bpe_50k.json", 50256, word_by_word=True)


def test_archive_round_trip_with_full_and_range_reads(spark, archive):
    ids = token_ids(TEXTS)
    expected = list(
        zip(range(len(ids)), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    (archive / "part-0000000-left-by-a-lost-task.rans").write_bytes(
        b"made up for the test"
    )
    assert sorted(read_archive(spark, str(archive)).collect()) == expected
    assert (
        sorted(read_archive(spark, str(archive), doc_range=(20, 29)).collect())
        == expected[20:30]
    )
    assert spark.read.parquet(str(archive / "checkpoints")).count() > 5
    with pytest.raises(FileExistsError):
        write_archive(documents(spark, []), str(archive), corpus.load_vocabulary())


def test_corruption_is_detected_and_isolated_to_its_block(spark, archive):
    def flip_bit(path: Path) -> None:
        data = bytearray(path.read_bytes())
        data[60] ^= 1
        path.write_bytes(data)

    flip_bit(min(archive.glob("part-*")))
    with pytest.raises(PySparkException, match="checksum"):
        read_archive(spark, str(archive)).collect()
    assert read_archive(spark, str(archive), doc_range=(20, 29)).count() == 10
    flip_bit(archive / "frequencies.bin")
    with pytest.raises(CorruptArchiveError):
        read_archive(spark, str(archive))


def test_handles_duplicates_null_ids_and_conflicting_columns(spark, tmp_path):
    docs = with_conflicting_columns(
        make_df(spark, [(3, "a"), (3, "a"), (None, "a"), (-1, "a")]),
        "packed_ids",
        "start",
    )
    write_archive(docs, str(tmp_path), corpus.load_vocabulary())
    result = (
        read_archive(spark, str(tmp_path))
        .orderBy("start")
        .select("doc_id", "start")
        .collect()
    )
    assert result == [(None, 0), (-1, 2), (3, 4), (3, 6)]


def test_empty_input(spark, tmp_path):
    write_archive(documents(spark, []), str(tmp_path), corpus.load_vocabulary())
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_tokenizer(spark, corpus_dir):
    docs = sorted(corpus.load(spark, corpus_dir, "documents").collect())
    ids = token_ids([doc.text for doc in docs])
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids]
    expected = zip(
        (doc.doc_id for doc in docs),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        checksums,
    )
    assert sorted(queries.token_archive(spark, corpus_dir).collect()) == list(expected)
