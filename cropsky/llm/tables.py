"""Readers for the input tables of the training-data jobs. Each is a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from cropsky.sources.inputs import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id, quality, toxic``. Only some documents are labelled."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding, label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))
