"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the previous stage's output and is materialized to the shared directory. Both
filters are trained on the labelled tables in the data directory, regardless of their input.

Every stage processes texts without truncation and accepts empty input. All but the last return rows
unchanged, including nulls and extra columns. The filters treat duplicate rows identically, and the
third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from cropsky.llm.bpe import Vocabulary, encode
from cropsky.llm.jaccard import drop_near_duplicates
from cropsky.llm.language import (
    UNDETERMINED,
    fit_language_identifier,
    identify_languages,
)
from cropsky.llm.mixing import mix_corpus
from cropsky.llm.quality import fit_quality_classifier, score_quality
from cropsky.llm.tables import read_documents, read_labels
from cropsky.workspace import materialize

MIN_QUALITY = 0.5
# A document with long quotes in a second language still scores about 0.5 for its primary language.
MIN_LANGUAGE_SCORE = 0.45
# Kept small because memory is tight after the first four stages. Does not affect the output tokens.
LEXICON_BYTES = 3 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring at least ``MIN_QUALITY``, or all of them if there are no labels."""
    classifier = fit_quality_classifier(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    scored = score_quality(_pack_original_row(docs, "text"), classifier)
    return scored.filter(col("score") >= MIN_QUALITY).select("original.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a corpus language. Drop texts with no letters."""
    identifier = fit_language_identifier(read_documents(spark, sf_dir))
    identified = identify_languages(_pack_original_row(docs, "text"), identifier)
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified.filter(is_confident).select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics. Null is its own category."""
    mixed = mix_corpus(_pack_original_row(docs, "doc_id", "text", "source", "lang"))
    return mixed.select("original.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting those columns if present.

    A null text produces no tokens.
    """
    encoded = encode(docs, Vocabulary.load(), LEXICON_BYTES).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_to_targets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operators cannot overwrite the input."""
    return docs.select(*columns, struct("*").alias("original"))
