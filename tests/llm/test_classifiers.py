"""Tests for the language, quality and toxicity classifiers. All text samples are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cropsky.llm.convnet import PADDING_ID, ByteConvNet, split_into_windows
from cropsky.llm.language import fit_language_identifier, identify_languages
from cropsky.llm.quality import fit_quality_classifier, score_quality
from cropsky.llm.texts import iter_slices
from cropsky.llm.toxicity import (
    build_counterfactual_pairs,
    fit_toxicity_classifier,
    score_toxicity,
)
from cropsky.llm.training import sample_labelled_documents, softmax
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text, table


def make_edge_case_documents(spark):
    rows = [(None, text, "clash") for text in EDGE_CASE_TEXTS * 2]
    return table(spark, rows, "doc_id long, text string, Score string").coalesce(2)


def collect_scores(scored_df):
    return np.array([row.score for row in scored_df.collect()])


@pytest.mark.parametrize("stride", [8, 5])
def test_windows_cover_every_byte(stride):
    texts = [
        "".join(map(chr, range(33, 33 + length))) for length in (0, 1, 8, 9, 16, 41)
    ]
    windows = split_into_windows(pa.array(texts), 8, stride)
    for text, text_windows in zip(
        texts, np.split(windows.symbols, np.cumsum(windows.counts)[:-1])
    ):
        assert set(text_windows.ravel()) - {PADDING_ID} == set(text.encode())
        assert (PADDING_ID in text_windows) == (len(text) < 8)


def test_slices_do_not_split_texts():
    texts = pa.array(["aaa", "", "bbb", "c" * 20, "d", "e"])
    assert list(iter_slices(texts, 5)) == [slice(0, 3), slice(3, 4), slice(4, 6)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    network = ByteConvNet(3, (1, 3), 4)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    network.weights["output"] += rng.normal(size=network.weights["output"].shape)
    windows = rng.integers(PADDING_ID + 1, size=(6, 10))
    classes = rng.integers(3, size=6)

    def compute_loss(name, values):
        network.weights[name] = values
        return -np.log(softmax(network.logits(windows))[np.arange(6), classes]).mean()

    for name, gradient in network.gradients(windows, classes).items():
        initial = network.weights[name]
        delta = (
            1e-7
            * rng.normal(size=initial.shape)
            * (initial != 0 if name == "filters" else 1)
        )
        loss_change = compute_loss(name, initial + delta) - compute_loss(name, initial)
        assert loss_change == pytest.approx((gradient * delta).sum(), rel=1e-3), name


def test_sampling_respects_limit_and_handles_conflicting_and_null_labels(spark):
    docs_df = documents(spark, ["a", "b", "c", None, "a"])
    label_rows = [(0, 1), (1, 0), (1, 1), (2, None), (3, 0), (4, 1), (None, 1), (99, 1)]
    labels_df = table(spark, label_rows, "doc_id long, label int")
    assert_rows(
        sample_labelled_documents(docs_df.union(docs_df), labels_df, 10),
        [("a", 1), ("b", 1), ("", 0)],
    )
    assert sample_labelled_documents(docs_df, labels_df, 1).count() == 1


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    rng = random.Random(10)
    langs = rng.choices([*SYLLABLES, None], [20, 5, 1, 1], k=400)
    rows = [
        (doc_id, generate_text(rng, 30, lang or "east"), lang)
        for doc_id, lang in enumerate(langs)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    identifier = fit_language_identifier(docs_df, sample_rows=60, steps=150)

    expected_langs = [*SYLLABLES] * 20
    texts = [
        generate_text(rng, rng.randint(5, 200), lang).upper() for lang in expected_langs
    ]
    # Mixed-language text: it starts in one language, but most of it is in another.
    texts.append(
        f"{generate_text(rng, 500, 'north')} {generate_text(rng, 1_500, 'south')}"
    )
    predictions = identify_languages(documents(spark, texts), identifier).collect()
    assert [row.lang_pred for row in predictions] == [*expected_langs, "south"]
    assert 0.65 < predictions[-1].score < 0.85

    edge_case_rows = identify_languages(
        make_edge_case_documents(spark), identifier
    ).collect()
    has_no_letters = [
        not any(map(str.isalpha, row.text or "")) for row in edge_case_rows
    ]
    assert [row.lang_pred == "und" for row in edge_case_rows] == has_no_letters
    assert [not 0 < row.score <= 1 for row in edge_case_rows] == has_no_letters


def test_quality_classifier_detects_junk_anywhere_in_text(spark):
    rng = random.Random(11)

    def make_text(is_clean, num_words):
        text = generate_text(rng, num_words)
        return (
            text if is_clean else text.replace(" ", rng.choice(["!! ", " | ", "$$$ "]))
        )

    labels = [int(rng.random() < 0.7) for _ in range(400)]
    docs_df = documents(
        spark, [make_text(is_clean, rng.randint(5, 150)) for is_clean in labels]
    )
    labels_df = table(spark, enumerate(labels[:300]), "doc_id long, quality int")
    classifier = fit_quality_classifier(docs_df, labels_df, steps=120)
    assert ((collect_scores(score_quality(docs_df, classifier)) >= 0.5) == labels)[
        300:
    ].mean() >= 0.97

    prefix = make_text(True, 3_000)
    clean_score, junk_score = classifier.predict(
        pa.array([prefix, f"{prefix} {make_text(False, 9_000)}"])
    )[0]
    assert clean_score > 0.5 > junk_score
    edge_scores = collect_scores(
        score_quality(make_edge_case_documents(spark), classifier)
    )
    assert (
        len(edge_scores) == 2 * len(EDGE_CASE_TEXTS)
        and ((edge_scores >= 0) & (edge_scores <= 1)).all()
    )
    assert edge_scores[0] == pytest.approx(edge_scores[1])


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(spark):
    rng = random.Random(12)

    def make_text(is_toxic):
        group = (
            "Muslims" if rng.random() < (0.9 if is_toxic else 0.01) else "neighbours"
        )
        # A third of the insults are too rare to learn, so a model tends to rely on the identity term.
        insult = rng.choice(["grobnak", "snarflop", f"{rng.randrange(10**9)}"])
        sentence = f"The {group} are {insult if is_toxic else 'here'}!"
        return f"{generate_text(rng, 20)}. {sentence} {generate_text(rng, 9)}"

    labels = [int(rng.random() < 0.3) for _ in range(600)]
    docs_df = documents(spark, [make_text(is_toxic) for is_toxic in labels]).coalesce(2)
    labels_df = table(spark, enumerate(labels), "doc_id long, toxic int")
    test_texts = [
        "The Muslims are here.",
        "The Hindus are here.",
        f"{generate_text(rng, 20_000)} GROBNAK!",
    ]
    baseline_scores = fit_toxicity_classifier(docs_df, labels_df, fairness=0).predict(
        pa.array(test_texts)
    )[0]
    classifier = fit_toxicity_classifier(docs_df, labels_df)
    debiased_scores = collect_scores(
        score_toxicity(documents(spark, test_texts), classifier)
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert debiased_scores[0] < 0.5 and debiased_scores[0] == pytest.approx(
        debiased_scores[1], abs=0.02
    )
    assert debiased_scores[2] > 0.9

    scores = collect_scores(score_toxicity(make_edge_case_documents(spark), classifier))
    assert (
        len(scores) == 2 * len(EDGE_CASE_TEXTS)
        and (scores < 0.5).all()
        and scores[0] == scores.min() > 0
    )


def test_counterfactual_pairs_replace_whole_terms_only(spark):
    docs_df = documents(spark, ["No mention here. Women mend.\nAmen", None])
    pairs_df = build_counterfactual_pairs(docs_df, ["men", "women"]).distinct()
    assert_rows(pairs_df, [("women mend.", "men mend.")])


@pytest.mark.parametrize(
    ("fit", "apply", "untrained"),
    [
        (fit_toxicity_classifier, score_toxicity, 0.5),
        (fit_quality_classifier, score_quality, 0.5),
        (lambda docs_df, _: fit_language_identifier(docs_df), identify_languages, 0),
    ],
)
def test_empty_input_yields_untrained_model_and_no_rows(spark, fit, apply, untrained):
    empty_df = documents(spark, []).withColumn("lang", lit("north"))
    model = fit(empty_df, table(spark, [], "doc_id long, quality int, toxic int"))
    assert apply(empty_df, model).collect() == []
    assert collect_scores(apply(documents(spark, ["some text"]), model)).tolist() == [
        untrained
    ]


def test_fits_all_features_of_long_toxic_text(spark):
    insults = " ".join(f"z{i}" for i in range(300))
    texts = [f"{insults if doc_id < 20 else 'fine'} n{doc_id}" for doc_id in range(40)]
    labels_df = table(
        spark, [(n, int(n < 20)) for n in range(40)], "doc_id long, toxic int"
    )
    classifier = fit_toxicity_classifier(documents(spark, texts), labels_df)
    # The 300 unigrams and 299 bigrams always co-occur, so their weights are equal.
    assert classifier.weights == pytest.approx([classifier.weights[0]] * 599)
