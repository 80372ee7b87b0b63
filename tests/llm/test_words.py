import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm.arrays import range_sums, slice_batch
from marginbook.llm.words import RunHasher, split_words
from tests.llm.support import words_of


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aab\x00é漢 \n\x0b\x1c ", max_size=60), min_size=1))
def test_splits_on_ascii_whitespace_and_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["ahead", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_shingle_hash_is_position_independent_and_order_sensitive():
    words = split_words(pa.array(["a b c x a b c", "c b a", "", "a b"]))
    hashes, offsets = RunHasher(words.hashes).shingles(
        words.offsets[:-1], words.offsets[1:], 3
    )
    assert offsets.tolist() == [0, 5, 6, 6, 7]
    assert hashes[0] == hashes[4] and len(set(hashes)) == 6


def test_empty_ranges_sum_to_zero():
    assert range_sums(
        np.arange(1, 5), np.array([0, 0, 2, 4]), np.array([0, 2, 4, 4])
    ).tolist() == [0, 3, 7, 0]


def test_slice_batch_splits_at_text_boundaries():
    assert [
        (part.start, part.stop)
        for part in slice_batch(pa.array(["ab", "c", "defgh", None, "i"]), 3)
    ] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
