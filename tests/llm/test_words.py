import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from scanmill.llm.annotation import iter_slices
from scanmill.llm.arrays import from_binary, sizes_to_offsets, concat_ranges, to_binary
from scanmill.llm.words import KarpRabin, Words
from tests.llm.texts import words_of

TEXTS = st.lists(st.text("abÉé1 .\n\t\u00a0🙂", max_size=20), min_size=1, max_size=6)


@given(TEXTS)
def test_verbatim_words_split_on_ascii_whitespace(texts):
    words = Words.verbatim([text.encode() for text in texts])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.units.tobytes().decode() == "".join(
        f"{word} " for text in texts for word in words_of(text)
    )


@given(TEXTS)
def test_folded_words_ignore_case_and_punctuation(texts):
    words = Words.folded(texts, str.isalnum)
    for i, text in enumerate(texts):
        assert (
            words.spelled(i)
            == "".join(c.lower() if c.isalnum() else " " for c in text).split()
        )


@given(st.lists(st.integers(1, 3), min_size=4, max_size=40))
def test_rolling_hashes_are_equal_iff_windows_are_equal(values):
    starts = np.arange(len(values) - 3)
    hashes = KarpRabin()(np.array(values, np.uint8), starts, starts + 4).tolist()
    windows = [tuple(values[start : start + 4]) for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@given(TEXTS, st.integers(1, 30))
def test_slices_contain_each_text_once_and_have_bounded_size(texts, slice_bytes):
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), slice_bytes)]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) < slice_bytes for chunk in chunks)


def test_sliced_binary_array_round_trip():
    binary_array = to_binary(
        np.arange(6, dtype=np.uint32), sizes_to_offsets([1, 0, 2, 3])
    )
    values, offsets = from_binary(binary_array[1:], np.uint32)
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3, 4, 5], [0, 0, 2, 5])
    assert concat_ranges(np.array([10, 50, 70]), np.array([2, 0, 3]), 4).tolist() == [
        10,
        14,
        70,
        74,
        78,
    ]
