"""Small test corpora. All texts, languages and labels are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "th sh ing er an st ly ed on wh".split(),
    "south": "ción ña ll os ue ía do ra que co".split(),
    "east": "жи ще ко на ст ов ый пр да ль".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "1234 5678",
    "\x00\x1f",
    "🙂 é 中文",
    "word " * 30_000,
]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate random sentences of synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        + rng.choices(["", ",", "."], [16, 1, 2])[0]
        for _ in range(num_words)
    )
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow, which avoids starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def embeddings(
    spark: SparkSession, vectors: Iterable[Sequence[float] | None]
) -> DataFrame:
    """Create an embeddings DataFrame with sequential ids starting at 0."""
    return table(spark, enumerate(vectors), "vec_id long, embedding array<float>")


def compute_components_and_degrees(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> tuple[list[int], list[int]]:
    """Return each node's connected component id (the lowest reachable node id) and degree."""
    neighbours = [set() for _ in range(num_nodes)]
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = [None] * num_nodes
    for start in range(num_nodes):
        stack = [start]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids, [len(adjacent) for adjacent in neighbours]
