import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cropsky.llm.bpe import MAX_FOLD_WORD_BYTES, Vocabulary, decode, encode
from cropsky.llm.bpe_words import SPLIT_PATTERN, split_by_pattern
from cropsky.llm.queries import token_round_trip
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text, table


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def small_vocabulary(vocabulary):
    """The 2,000 lowest-ranked tokens, plus one token that no merge can produce."""
    ranks = {token: rank for token, rank in vocabulary.ranks.items() if rank < 2_000}
    return Vocabulary(ranks | {b" qzxjv": 2_000})


def build_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def make_edge_case_texts():
    rng = random.Random(4)
    fragments = [
        *"aA1é中🙂'.!=- \n\t\r\x1c\x85\xa0\u2028",
        "'s",
        "'ll",
        "'S",
        "  ",
        " the",
        "aaaa",
    ]
    return [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> qzxjv qzxjvs",
        "a" * MAX_FOLD_WORD_BYTES,
        "=" * 20_001
        + " " * 1_000
        + generate_text(rng, 2_000).replace(" ", "").replace(".", ""),
        *(generate_text(rng, 200, language) for language in SYLLABLES),
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)),
    ]


def test_round_trip_digests_match_tiktoken(spark, vocabulary, tmp_path):
    texts = make_edge_case_texts()
    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    documents(spark, texts).coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")

    def compute_count_and_digests(text):
        ids = np.array(tiktoken_encode(text), "<u4")
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    expected = [
        (doc_id, *compute_count_and_digests(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(token_round_trip(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("lexicon_bytes", [0, 3_000])
def test_lexicon_size_does_not_affect_token_ids(spark, small_vocabulary, lexicon_bytes):
    rows = [(None, text, "clash") for text in [*make_edge_case_texts(), "x"]]
    docs = table(spark, rows, "doc_id long, text string, token_ids string").coalesce(2)
    encoded = encode(docs, small_vocabulary, lexicon_bytes)
    actual = encoded.withColumn(
        "decoded", decode(col("token_ids"), small_vocabulary)
    ).collect()
    tiktoken_encode = build_tiktoken_encoder(small_vocabulary)
    assert [row.token_ids for row in actual] == [
        tiktoken_encode(text or "") for _, text, _ in rows
    ]
    assert [row.decoded for row in actual] == [
        (text or "").encode() for _, text, _ in rows
    ]


@settings(max_examples=50, deadline=None)
@given(st.text("aeinsté", min_size=MAX_FOLD_WORD_BYTES + 1, max_size=600))
def test_long_word_merges_match_tiktoken(small_vocabulary, word):
    ids, unmerged = small_vocabulary.prepare(pa.array([word]))
    assert (ids[0].as_py(), unmerged[0]) == (
        build_tiktoken_encoder(small_vocabulary)(word),
        False,
    )


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(st.text("as'1.é \n\x1c\x85\xa0\u1680\u2003\u3000") | st.text(), max_size=5)
)
def test_split_by_pattern_matches_regex(texts):
    words = split_by_pattern(pa.array(texts, pa.string()))
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert words.sizes.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.codes).to_pylist() == sum(expected, [])


def test_rank_map_is_scalar_subquery_not_joined_column(spark, small_vocabulary, capsys):
    encode(documents(spark, ["some text"]), small_vocabulary).explain()
    plan = capsys.readouterr().out
    assert "Subquery" in plan and "AS ranks_" not in plan and "Join" not in plan


def test_empty_input_returns_no_rows(spark, small_vocabulary):
    assert encode(documents(spark, []), small_vocabulary).collect() == []


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary({b"a": 0})
