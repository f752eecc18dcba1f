"""An exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would have every bit set a few levels above its leaves. Spark
therefore first reduces and partitions the corpus without losing any link, and each partition gets
its own trees:

1. Documents with identical shingle sets are deduplicated into one node.
2. A set is pruned if it has too many private shingles (found in no other set) to match anything.
3. Sets that differ only in private shingles, such as pages from one template, become one node.
4. The remaining nodes are grouped into bounded-size tiles if they share one of their rarest
   shingles (prefix filtering).

A tile's trees are traversed together, and the remaining candidate pairs are verified exactly.
Shingles and sets are identified by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cropsky.llm.components import assign_component_ids
from cropsky.llm.private_shingles import count_private_shingles
from cropsky.llm.set_tiles import find_links
from cropsky.llm.shingles import Similarity, build_shingle_sets
from cropsky.llm.texts import annotate_texts
from cropsky.operators.joins import with_join_hint
from cropsky.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SET_KEY = ["digest", "size"]
# Estimated memory per broadcast key, with headroom for the copies made on the driver.
KEY_BYTES = 128


def jaccard_join(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Link all similar documents, returning one row per input row.

    Texts are never truncated, and the threshold is inclusive. Texts that are null or contain no
    words are never linked. Every row is a document, so duplicate rows count as copies of each
    other. A row with a null id is linked as usual but never supplies the component id. Other
    columns are ignored, and an empty input gives an empty result.

    Args:
        docs: The documents to compare.
        similarity: The criteria for linking two documents.
        count_links: Whether to return ``n_links``. Disabling it gives the same components, and the
            time for a large near-duplicate cluster then scales with its size, not its link count.

    Returns:
        ``doc_id``; ``n_shingles``, the size of its shingle set; ``component_id``, the minimum id in
        its connected component; ``n_links``, the number of other rows similar to it.
    """
    components = _compute_components(docs, similarity, count_links).select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` component, with all its columns.

    Rows with the same id and text are kept once. Texts without words are never linked, so they are
    all kept.
    """
    components = _compute_components(docs, similarity, count_links=False)
    representatives = components.filter(equal_null("doc_id", "component_id"))
    retained_keys, metrics = materialize_with_metrics(
        representatives.groupBy("row_key").agg((count("*") > 1).alias("repeated")),
        keys=count("*"),
        repeated=count_if("repeated"),
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        keys = with_join_hint(keys.select("row_key"), metrics["keys"] * KEY_BYTES)
        return docs.join(keys, _row_key(docs) == keys["row_key"], "left_semi")

    if not metrics["repeated"]:
        return filter_by_keys(retained_keys)
    deduplicated = filter_by_keys(retained_keys.filter("repeated")).dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_keys(retained_keys.filter(~col("repeated"))).union(deduplicated)


def _row_key(docs: DataFrame) -> Column:
    return xxhash64(docs["doc_id"], docs["text"])


def _compute_components(
    docs: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    def compute_set_keys(texts: pa.Array) -> list[np.ndarray]:
        shingle_sets = build_shingle_sets(texts, similarity.words)
        return [shingle_sets.digests, shingle_sets.sizes]

    docs = docs.select("doc_id", "text", _row_key(docs).alias("row_key"))
    doc_digests = materialize(
        annotate_texts(docs, compute_set_keys, "digest long, size long").drop("text")
    )
    sets, metrics = materialize_with_metrics(
        doc_digests.filter(col("size") > 0)
        .groupBy(SET_KEY)
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id()),
        shingles=F.sum("size"),
    )
    private_counts = count_private_shingles(
        docs, similarity.words, metrics["shingles"] or 0
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    candidates = sets.join(private_counts, "digest", "left").filter(
        max_overlap >= similarity.least_overlap(col("size"))
    )
    components = _link_similar_sets(
        _collect_shared_shingles(docs, candidates, similarity), similarity, count_links
    )
    labelled_sets = assign_component_ids(
        sets.join(components, "node", "left").select(
            *SET_KEY,
            "first_id",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    return doc_digests.join(labelled_sets, SET_KEY, "left").withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def _collect_shared_shingles(
    docs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add each candidate's shared ``shingles``, rarest first, and drop those with too few."""
    candidates, num_candidates = materialize_with_count(
        candidates.select("node", "row_key", "size", "copies")
    )
    keys = with_join_hint(
        candidates.select("row_key", "node"), num_candidates * KEY_BYTES
    )
    texts = docs.join(keys, "row_key").groupBy("node").agg(first("text").alias("text"))
    shingle_lists = annotate_texts(
        texts,
        lambda batch: [build_shingle_sets(batch, similarity.words).lists],
        "shingles array<long>",
    )
    shingle_lists = materialize(shingle_lists.drop("text"))
    postings = shingle_lists.select("node", explode("shingles").alias("shingle"))
    frequencies = materialize(
        postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared_shingles = (
        postings.hint("merge")
        .join(frequencies, "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(rarest_first.alias("shingles"))
    )
    has_min_overlap = size("shingles") >= similarity.least_overlap(col("size"))
    fingerprint = struct(xxhash64("size", "shingles"), xxhash64("shingles", "size"))
    return materialize(
        shared_shingles.join(candidates.drop("row_key"), "node")
        .filter(has_min_overlap)
        .withColumn("look", fingerprint)
    )


def _link_similar_sets(
    sets: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return the ``links`` and ``component`` of each ``node`` that is similar to another set.

    Sets with the same fingerprint (``look``) have the same size and shared shingles, so only one
    representative per group is compared.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    overlap = size("shingles").cast("long")
    is_similar_within_group = denominator * overlap >= numerator * (
        2 * col("size") - overlap
    )
    groups = materialize(
        sets.groupBy("look").agg(
            F.min("node").alias("leader"),
            F.sum("copies").alias("rows"),
            F.max(is_similar_within_group).alias("alike"),
        )
    )
    representatives = sets.select("node", "size", "shingles").join(
        groups.select(col("leader").alias("node"), col("rows").alias("copies")), "node"
    )
    components = find_links(materialize(representatives), similarity, count_links)
    components = components.withColumnRenamed("node", "leader")
    intra_group_links = when(col("alike"), col("rows") - col("copies")).otherwise(0)
    return (
        sets.join(groups.join(components, "leader", "left"), "look")
        .select(
            "node",
            (intra_group_links + coalesce("links", lit(0))).alias("links"),
            coalesce("component", "leader").alias("component"),
        )
        .filter(col("links") > 0)
    )
