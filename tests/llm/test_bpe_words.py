from itertools import product

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cropsky.llm.bpe_words import SPLIT_PATTERN, split_by_pattern


def assert_split_matches_pattern(texts):
    words = split_by_pattern(pa.array(texts, pa.string()))
    expected = list(map(regex.compile(SPLIT_PATTERN).findall, texts))
    np.testing.assert_array_equal(words.sizes, list(map(len, expected)))
    assert words.vocabulary.take(words.codes).to_pylist() == [
        w for matches in expected for w in matches
    ]


def test_splits_all_short_strings_of_representative_characters():
    alphabet = "'sl1. \n é"
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(alphabet, repeat=length)
    ]
    assert_split_matches_pattern(texts)


def test_splits_all_character_classes_and_utf8_widths():
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 37)]
    assert_split_matches_pattern(
        [f"a{c}1{c}{c}. {c}'s{c}" for c in map(chr, code_points)]
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("'''strevmldS  \t\x00\x1c\x85　²語𝒜🙂!") | st.text()))
def test_matches_do_not_cross_text_boundaries(texts):
    assert_split_matches_pattern(texts)
