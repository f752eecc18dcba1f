"""Jobs that run each operator on a full table from a data directory, with production settings.

Jobs that train a model exclude one fold of the documents from training and flag it as
``held_out``, so their output also shows how well the model generalises to unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from cropsky.llm.bpe import Vocabulary, decode, encode
from cropsky.llm.bpe_expressions import concatenate_pieces
from cropsky.llm.embedding_dedup import link_embeddings
from cropsky.llm.jaccard import jaccard_join
from cropsky.llm.language import fit_language_identifier, identify_languages
from cropsky.llm.mixing import mix_corpus
from cropsky.llm.multi_index import build_index, search
from cropsky.llm.quality import fit_quality_classifier, score_quality
from cropsky.llm.sharding import assign_shards, record_bytes
from cropsky.llm.shingles import Similarity
from cropsky.llm.suffix_tree import fit_suffix_tree, score_texts
from cropsky.llm.tables import read_documents, read_embeddings, read_labels
from cropsky.llm.toxicity import fit_toxicity_classifier, score_toxicity
from cropsky.llm.training import in_fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    classifier = fit_toxicity_classifier(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, classifier), held_out)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    classifier = fit_quality_classifier(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    return _select_predictions(score_quality(docs, classifier), held_out)


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, with a checksum for verifying written shards."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        record_bytes().alias("size"),
        coalesce(crc32(col("text").cast("binary")), lit(0)).alias("text_crc32"),
    )
    return assign_shards(records, num_shards, col("size"), records.columns).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, neighbours: int = 20
) -> DataFrame:
    """Find the nearest neighbours by inner product for every twentieth vector."""
    vectors = read_embeddings(spark, data_dir)
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), neighbours
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(rank_file)
    token_ids = col("token_ids")
    id_bytes = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.ranks))
    ]
    return encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(concatenate_pieces(token_ids, id_bytes), 256).alias("ids_sha256"),
        sha2(decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus by token count, rebalancing sources, languages and topics."""
    mixed = mix_corpus(read_documents(spark, data_dir))
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability")


def similar_documents(
    spark: SparkSession, data_dir: str, count_links: bool = True
) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    similarity = Similarity(words=3, threshold=0.9)
    return jaccard_join(read_documents(spark, data_dir), similarity, count_links)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity and pick one to keep per cluster."""
    return link_embeddings(read_embeddings(spark, data_dir), threshold=0.9)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a language model trained on the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    tree = fit_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
