import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cropsky.llm import mixing
from cropsky.llm.mixing import Margin, calibrate, mix_corpus, rake, sample_mixture
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string"


def test_raking_matches_both_margins_and_preserves_odds_ratio():
    cells = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    supply = np.array([4.0, 1.0, 2.0, 3.0])
    sampled = supply * rake(cells, supply, [np.array([0.3, 0.7]), np.array([0.5, 0.5])])
    assert (
        sampled[0] + sampled[1],
        sampled[0] + sampled[2],
        sampled.sum(),
    ) == pytest.approx((0.3, 0.5, 1))
    assert sampled[0] * sampled[3] / (sampled[1] * sampled[2]) == pytest.approx(6)


def test_raking_compensates_for_fully_sampled_cell():
    cells = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    supply = np.array([3.0, 0.6, 0.6, 0.02])
    sampling_rates = rake(cells, supply, [np.array([0.6, 0.4])] * 2)
    assert sampling_rates[3] == 1
    assert supply * sampling_rates == pytest.approx([0.22, 0.38, 0.38, 0.02])


def test_sample_matches_target_token_shares(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "news", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["north", "south"], [4 if source == "web" else 1, 1])[0]
        text = rng.choice(["word ", "word ", "License "]) * rng.randint(1, 30)
        rows.append((doc_id, text * (2 if source == "books" else 1), source, lang))
    margins = [
        Margin("source", {"web": 0.3, "books": 0.4}),
        Margin("lang", exponent=0),
        Margin("topic", {"legal": 0.2}),
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    mixed_pdf = mix_corpus(docs_df, margins, budget=0.3).toPandas()
    token_share = mixed_pdf.n_tokens / mixed_pdf.n_tokens.sum()
    masks = [
        mixed_pdf.source == "web",
        mixed_pdf.source == "books",
        mixed_pdf.lang == "north",
    ]
    actual_shares = [
        token_share[mask].sum() for mask in [*masks, mixed_pdf.topic == "legal"]
    ]
    assert actual_shares == pytest.approx([0.3, 0.4, 0.5, 0.2], abs=0.02)
    corpus_tokens = sum(len(row[1].split()) for row in rows)
    assert mixed_pdf.n_tokens.sum() / corpus_tokens == pytest.approx(0.3, abs=0.01)
    repartitioned_pdf = (
        mix_corpus(docs_df.repartition(7), margins, budget=0.3)
        .select("doc_id")
        .toPandas()
    )
    assert sorted(repartitioned_pdf.doc_id) == sorted(mixed_pdf.doc_id)


def test_reports_shortfall_when_target_exceeds_supply(spark):
    rows = [
        (doc_id, "x", "rare" if doc_id < 10 else "web", None) for doc_id in range(100)
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    mixture = calibrate(docs_df, [Margin("source", {"rare": 0.5})], lit(1), budget=0.5)
    assert mixture.probabilities == pytest.approx([40 / 90, 1])
    assert mixture.miss == pytest.approx(0.3)
    assert sample_mixture(docs_df, mixture).where("source = 'rare'").count() == 10


def test_full_budget_preserves_edge_cases_duplicates_and_input_columns(spark):
    rows = [
        (None, text, None, None, "mine", "replaced") for text in EDGE_CASE_TEXTS * 2
    ]
    mixed_df = mix_corpus(
        table(spark, rows, f"{DOCUMENT_SCHEMA}, cell string, probability string"),
        budget=1,
    )
    assert_rows(
        mixed_df.select("text", "cell", "probability"),
        [(r[1], "mine", 1.0) for r in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "web", "north")]])
def test_handles_input_without_tokens(spark, rows):
    assert mix_corpus(table(spark, rows, DOCUMENT_SCHEMA), budget=1).count() == len(
        rows
    )


def test_rejects_shares_summing_to_more_than_one():
    with pytest.raises(ValueError, match="beyond 1"):
        Margin("source", {"web": 0.7, "books": 0.4})


def test_high_cardinality_margin_has_one_target_per_source(spark):
    docs_df = table(
        spark,
        [(doc_id, "x", f"site{doc_id}", None) for doc_id in range(1000)],
        DOCUMENT_SCHEMA,
    )
    mixture = calibrate(docs_df, [Margin("source")], lit(1), budget=0.5)
    assert mixture.probabilities == pytest.approx([0.5] * 1000)
    assert mixture.miss == pytest.approx(0)


@pytest.mark.parametrize(
    "lang", [Margin("lang"), Margin("lang", {"north": 0.45, "absent": 0.1})]
)
def test_distributed_calibration_matches_in_memory(spark, monkeypatch, lang):
    sizes = {
        None: 900,
        "web": 90_000,
        "void": 0,
        **{f"site{n}": 1 + n for n in range(300)},
    }
    cells = [
        (source, language, size)
        for source, size in sizes.items()
        for language in ("north", "south")
    ]
    docs_df = table(
        spark,
        [(n, "x", *cell) for n, cell in enumerate(cells)],
        f"{DOCUMENT_SCHEMA}, size long",
    )
    args = (docs_df, [Margin("source"), lang], col("size"))
    in_memory = calibrate(*args)
    monkeypatch.setattr(mixing, "MEMORY_BYTES", 0)
    distributed = calibrate(*args)
    assert in_memory.probabilities.max() == pytest.approx(1)
    assert distributed.probabilities == pytest.approx(in_memory.probabilities)
    assert distributed.miss == pytest.approx(in_memory.miss)
    expected = sample_mixture(docs_df, in_memory).select("doc_id").collect()
    assert sorted(
        sample_mixture(docs_df, distributed).select("doc_id").collect()
    ) == sorted(expected)
