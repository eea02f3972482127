"""Tests that batch tokenization matches tokenizing each text individually."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from codeassay.llm.words import Words
from tests.llm.support import ascii_lower, split_words

TEXTS = st.lists(st.text("aaaaB\0é😀 \n\r\x1c", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
def test_words_match_reference_and_map_to_unique_hashes(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], lower=True)
    expected = [split_words(ascii_lower(text)) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == [len(text_words) for text_words in expected]
    assert words.spaced()[0].decode() == "".join(f"{word} " for word in all_words)
    hashes = words.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))
