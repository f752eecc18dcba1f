import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, repeat

from cropsky.llm import packets, suffix_tree
from cropsky.llm.suffix_tree import DISCOUNT, fit_suffix_tree, score_texts
from cropsky.workspace import get_shared_folder
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table

END = b""


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), END]


class ReferenceSuffixTree:
    """Pure-Python reference model that counts all n-grams in dicts and backs off recursively."""

    def __init__(self, texts, depth, min_count):
        self.depth, self.followers = depth, {}
        for text in texts:
            tokens = [END, *tokenize(text)]
            for position in range(1, len(tokens)):
                for start in range(max(position - depth, 0), position + 1):
                    context = tuple(tokens[start:position])
                    self.followers.setdefault(context, Counter())[tokens[position]] += 1
        self.words, self.retained = self.followers[()], {}
        self.mass = self.words.total() + len(self.words) + 1
        penalty = math.log(self.words.total() + 1) / 2
        for context in sorted(self.followers.keys() - {()}, key=len):
            counts = self.followers[context]
            frequent = {
                word: count for word, count in counts.items() if count >= min_count
            }
            outcomes = [
                (count, self.chance(context[1:], word))
                for word, count in frequent.items()
            ]
            outcomes.append(
                (
                    counts.total() - sum(frequent.values()),
                    1 - sum(p for _, p in outcomes),
                )
            )
            gain = sum(
                count * math.log(count / counts.total() / p)
                for count, p in outcomes
                if count
            )
            if frequent and gain > penalty * len(frequent):
                self.retained[context] = {
                    word: (count - DISCOUNT) / counts.total()
                    for word, count in frequent.items()
                }

    def chance(self, context, word):
        if not context:
            return (self.words[word] + 1) / self.mass
        discounted = self.retained.get(context, {})
        return discounted.get(word, 0) + (1 - sum(discounted.values())) * self.chance(
            context[1:], word
        )

    def result(self, text):
        words = tokenize(text)
        tokens = (END, *words)
        contexts = (
            tokens[max(end - self.depth, 0) : end] for end in range(1, len(tokens))
        )
        return (
            len(words),
            sum(word in self.words for word in words),
            sum(math.log10(self.chance((), word)) for word in words),
            sum(map(math.log10, map(self.chance, contexts, words))),
        )


def generate_ngram_texts(rng, count):
    """Generate texts in which each word depends on zero to three preceding words."""
    phrases = ["red x y one", "blue x y two", "Big cat", "a", "b", "c", "a b c", "É"]
    return [
        " ".join(
            ["start", *rng.choices([*phrases, f"rare{rng.randrange(300)}"], k=length)]
        )
        for length in rng.choices(range(12), k=count)
    ]


@pytest.fixture(scope="module")
def training():
    return [*generate_ngram_texts(random.Random(5), 500), *[None, ""] * 4]


def test_scores_match_reference_and_beat_unigram_baseline_on_unseen_texts(
    spark, training
):
    unseen_texts = generate_ngram_texts(random.Random(6), 100)
    texts = [*unseen_texts, *EDGE_CASE_TEXTS, "red x y two", "unseen x y one cat"]
    tree = fit_suffix_tree(documents(spark, training).repartition(3))
    scored_df = score_texts(
        documents(spark, texts).withColumn("rare", lit("clash")), tree
    )
    reference = ReferenceSuffixTree(training, depth=3, min_count=5)
    assert_rows(
        scored_df,
        [(doc_id, *reference.result(text)) for doc_id, text in enumerate(texts)],
    )
    base_score, score = (
        sum(reference.result(text)[column] for text in unseen_texts)
        for column in (2, 3)
    )
    assert score > 0.7 * base_score


def test_prunes_uninformative_contexts_and_probabilities_sum_to_one(training):
    reference = ReferenceSuffixTree(training, depth=3, min_count=5)
    assert (b"red", b"x", b"y") in reference.retained
    assert (b"a", b"big") not in reference.retained
    for context in reference.retained:
        probabilities = [
            reference.chance(context, word) for word in [*reference.words, b"new"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_untrained_model_handles_duplicate_rows_and_empty_input(spark):
    tree = fit_suffix_tree(documents(spark, []))
    docs_df = table(spark, [(None, "a b")] * 2, "doc_id long, text string")
    assert_rows(score_texts(docs_df, tree), [(None, 3, 0, 0.0, 0.0)] * 2)
    assert score_texts(docs_df.limit(0), tree).collect() == []


@pytest.mark.parametrize(
    ("broadcast", "blocks"), [(0, 1), (20, suffix_tree.SIEVE_BLOCKS)]
)
def test_scores_are_independent_of_broadcast_and_filter_size(
    spark, training, monkeypatch, broadcast, blocks
):
    monkeypatch.setattr(suffix_tree, "SIEVE_BLOCKS", blocks)
    texts = [*generate_ngram_texts(random.Random(6), 100), *EDGE_CASE_TEXTS]
    tree = fit_suffix_tree(documents(spark, training))
    scored_df = score_texts(documents(spark, texts), tree, broadcast)
    reference = ReferenceSuffixTree(training, depth=3, min_count=5)
    assert_rows(
        scored_df,
        [(doc_id, *reference.result(text)) for doc_id, text in enumerate(texts)],
    )


def test_retains_phrase_at_min_count_in_large_corpus(spark):
    filler_df = spark.range(1100).select(repeat(lit("a "), 10_000).alias("text"))
    tree = fit_suffix_tree(
        filler_df.union(documents(spark, ["hoar frost"] * 5).select("text"))
    )
    assert tree.tokens > 11_000_000
    scored_row = score_texts(documents(spark, ["hoar frost"]), tree).first()
    # Each token's context is the previous token. Longer contexts add too little gain and are pruned.
    smoothed_total = tree.tokens + tree.vocabulary + 1
    discounted_count = 5 - DISCOUNT
    p_hoar = (discounted_count + 2 * DISCOUNT * 6 / smoothed_total) / 1105
    p_frost, p_end = (
        (discounted_count + DISCOUNT * (count + 1) / smoothed_total) / 5
        for count in (5, 1105)
    )
    assert scored_row.score == pytest.approx(math.log10(p_hoar * p_frost * p_end))


def test_scores_are_independent_of_bucket_size(spark, training, monkeypatch):
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_BUCKET", 200)
    texts = [*generate_ngram_texts(random.Random(7), 100), *EDGE_CASE_TEXTS]
    tree = fit_suffix_tree(documents(spark, training).repartition(3))
    reference = ReferenceSuffixTree(training, depth=3, min_count=5)
    expected = [(doc_id, *reference.result(text)) for doc_id, text in enumerate(texts)]
    assert_rows(score_texts(documents(spark, texts), tree), expected)


def test_scores_are_independent_of_broadcast_limit_batch_size_and_splits(
    spark, training, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "BROADCAST_SEQUENCES", 8)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_BUCKET", 150)
    monkeypatch.setattr(packets, "ROWS_PER_BATCH", 20)
    texts = [*generate_ngram_texts(random.Random(8), 100), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), *[(None, texts[0]), (1, texts[2])] * 2]
    tree = fit_suffix_tree(documents(spark, training))
    scored_df = score_texts(table(spark, rows, "doc_id long, text string"), tree, 8)
    reference = ReferenceSuffixTree(training, depth=3, min_count=5)
    assert_rows(scored_df, [(doc_id, *reference.result(text)) for doc_id, text in rows])
    assert (
        len({Path(file).parent for file in scored_df.inputFiles()})
        == suffix_tree.SCORING_SPLITS
    )


def test_fit_leaves_only_vocabulary_and_tree_on_disk(spark, training):
    shared_dir = Path(get_shared_folder(spark))
    existing_markers = set(shared_dir.rglob("_SUCCESS"))
    assert fit_suffix_tree(documents(spark, training), depth=1).depth == 1
    assert len(set(shared_dir.rglob("_SUCCESS")) - existing_markers) == 2
