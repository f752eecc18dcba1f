import random

import pytest

import corpus_pipeline
from cropsky.llm.bpe import Vocabulary
from cropsky.workspace import materialize
from tests.llm.corpus import generate_text, table

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, score string, topic int"
)
CLEAN = range(200)
JUNK = range(200, 260)
NUMBERS = range(260, 280)
COPY, NEAR_COPY, LONG, NO_TEXT = range(280, 284)


@pytest.fixture(scope="module")
def texts():
    """Return synthetic documents. The numeric ones count as high quality but have no language."""
    rng = random.Random(13)
    clean = [
        generate_text(rng, rng.randint(100, 200), get_language(doc_id))
        for doc_id in CLEAN
    ]
    junk = [
        generate_text(rng, 80, get_language(doc_id)).replace(" ", "!! ")
        for doc_id in JUNK
    ]
    numeric = [" ".join(map(str, rng.sample(range(9_999), 80))) for _ in NUMBERS]
    return [
        *clean,
        *junk,
        *numeric,
        clean[0],
        f"{clean[1]} more",
        generate_text(rng, 30_000),
        None,
    ]


def get_language(doc_id):
    return "north" if doc_id % 4 else "south"


def write_corpus(spark, data_dir, texts):
    rows = [
        (
            doc_id,
            text,
            get_language(doc_id),
            ("web", "web", None)[doc_id % 3],
            "mine",
            7,
        )
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK))
        for doc_id in range(0, min(len(texts), COPY), 2)
    ]
    table(spark, rows + rows[5:6], DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, texts, tmp_path):
    docs_df = corpus_df = write_corpus(spark, tmp_path, texts)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == corpus_df.dtypes
            and docs_df.exceptAll(corpus_df).isEmpty()
        )
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert set(ids_by_stage["quality"]) - {NO_TEXT} == {
        *CLEAN,
        *NUMBERS,
        COPY,
        NEAR_COPY,
        LONG,
    }
    assert ids_by_stage["language"] == sorted([*CLEAN, 5, COPY, NEAR_COPY, LONG])
    assert ids_by_stage["near_duplicates"] == [*CLEAN, LONG]
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["near_duplicates"])
        and len(ids_by_stage["mixing"]) > 60
    )
    tokens_by_id = {rank: token for token, rank in Vocabulary.load().ranks.items()}
    decoded = {
        row.doc_id: b"".join(map(tokens_by_id.get, row.token_ids))
        for row in docs_df.collect()
    }
    assert decoded == {
        doc_id: texts[doc_id].encode() for doc_id in ids_by_stage["mixing"]
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
