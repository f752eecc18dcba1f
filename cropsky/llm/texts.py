"""Helpers for tokenising texts and applying vectorised functions to them, a few megabytes at a time."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from cropsky.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    run_start_mask,
    segment_sums,
)
from cropsky.workspace import register_pickle_by_value

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextFunction = Callable[[pa.Array], Sequence[np.ndarray | pa.Array]]


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def iter_slices(texts: pa.Array, size_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``size_bytes`` each, without splitting any text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_start_mask(offsets // size_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(texts)]))


def annotate_texts(docs: DataFrame, func: TextFunction, schema_ddl: str) -> DataFrame:
    """Add the columns in ``schema_ddl``, for each of which ``func`` returns one value per text."""
    _configure_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    @arrow_udf(schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        results = (func(texts[rows]) for rows in iter_slices(texts))
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(columns, names) for columns in results]
        )

    # Filters on a generator's output are not pushed below it, so Spark cannot run the UDF twice.
    return docs.drop(*names).select("*", inline(array(annotate_udf(sanitised_text()))))


def flat_map_texts(
    docs: DataFrame,
    func: TextFunction,
    schema_ddl: str,
    combine: Callable[[Iterator[Sequence]], Iterator[Sequence]] = iter,
) -> DataFrame:
    """Apply ``func`` to each slice of texts. It returns the columns of any number of output rows.

    ``combine`` optionally transforms a task's per-slice results before they are emitted.
    """
    _configure_arrow_batch_size(docs.sparkSession)
    names = StructType.fromDDL(schema_ddl).names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch["text"])
        )
        for columns in combine(map(func, texts)):
            yield pa.record_batch(list(columns), names)

    return docs.select(sanitised_text()).mapInArrow(map_partition, schema_ddl)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already sets a limit.

    Several copies of each batch are held off-heap, where executor memory is tightest.
    """
    register_pickle_by_value()
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        sizes: Number of words in each text.
        codes: The words of all texts, concatenated, as indices into ``vocabulary``.
        vocabulary: The distinct words.
    """

    sizes: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        sizes = segment_sums(non_empty, word_lists.value_lengths().to_numpy())
        return cls(sizes, encoded.indices.to_numpy(), encoded.dictionary)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.sizes)

    @property
    def counts(self) -> np.ndarray:
        """The number of occurrences of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split each text on ASCII whitespace."""
    return Words.from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    )
    return hashes.view(np.int64)
