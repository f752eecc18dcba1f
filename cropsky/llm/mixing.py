"""Sample a corpus to target token shares using iterative proportional fitting (raking).

Tokens are aggregated per cell, a combination of one value from each margin, such as source,
language and topic. Raking finds one scaling factor per value such that sampling each cell with the
product of its factors meets the targets of all margins at once (Deming and Stephan 1940). A small
cell table is raked on the driver and broadcast. A large one is raked as a DataFrame with the same
algorithm and joined to the documents.
"""

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    transform,
    try_divide,
    when,
)

from cropsky.folders import TempFolder
from cropsky.llm.training import deterministic_uniform
from cropsky.operators.joins import with_join_hint
from cropsky.workspace import materialize, materialize_with_metrics, new_scratch_path

log = logging.getLogger(__name__)

# Size limit for raking in memory, and the estimated overhead per cell on top of its values.
MEMORY_BYTES = 64 << 20
CELL_BYTES = 128
MAX_ITERATIONS = 2_000
TOLERANCE = 1e-6
# Keeps the factors finite when the targets are infeasible.
MAX_SCALING_FACTOR = 1e12
# Lowercase phrases that identify a document's topic. The first matching topic is used.
TOPIC_PHRASES = {
    "legal": ("license", "copyright", "rights reserved", "terms of use"),
    "technical": ("password", "api_key", "token", "secret", "http"),
    "contact": ("@", "phone", "address"),
}


@dataclass(frozen=True)
class Margin:
    """A column and the target share of the mixture's tokens for each of its values.

    Attributes:
        column: The column name. Its values are compared as strings.
        shares: Explicit target shares by value. All other values, including null, form one group
            that gets the remainder.
        exponent: Without ``shares``, a value's share is proportional to its token count raised to
            this power: 1 keeps the corpus distribution and 0 makes it uniform. Null is treated as a
            separate value.
    """

    column: str
    shares: Mapping[str, float] | None = None
    exponent: float = 0.7

    def __post_init__(self):
        shares = list((self.shares or {}).values())
        if min(shares, default=0) < 0 or sum(shares) > 1 + TOLERANCE:
            raise ValueError(
                f"the shares of {self.column} must not be negative or add up beyond 1"
            )


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities.

    Attributes:
        margins: The margins that define a cell.
        chances: Each ``cell`` (an array with one value per margin) and the ``probability`` of
            sampling its documents. Values not listed in a margin's ``shares`` are null.
        size_bytes: Estimated in-memory size of ``chances``.
        miss: Maximum deviation of any value's tokens from its target, as a fraction of the budget.
    """

    margins: Sequence[Margin]
    chances: DataFrame
    size_bytes: int
    miss: float

    @property
    def probabilities(self) -> np.ndarray:
        """All sampling probabilities, collected to the driver and ordered by cell."""
        return self.chances.orderBy("cell").toArrow()["probability"].to_numpy()


CORPUS_MARGINS = (Margin("source"), Margin("lang"), Margin("topic", exponent=0.85))


def mix_corpus(
    docs: DataFrame,
    margins: Sequence[Margin] = CORPUS_MARGINS,
    budget: float = 0.5,
    topic: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``topic`` and ``n_tokens`` to the documents, then ``calibrate`` a mixture and sample it.

    Tokens are whitespace-separated words, and a null text has none. If ``topic`` is not given, it
    is inferred from ``TOPIC_PHRASES`` and defaults to ``general``. Existing ``topic``, ``n_tokens``
    and ``probability`` columns are overwritten.
    """
    n_tokens = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")
    topic = _infer_topic() if topic is None else topic
    tagged = docs.withColumns({"topic": topic, "n_tokens": n_tokens})
    return sample_mixture(
        tagged, calibrate(tagged, margins, col("n_tokens"), budget), seed
    )


def calibrate(
    docs: DataFrame, margins: Sequence[Margin], tokens: Column, budget: float = 0.5
) -> Mixture:
    """Fit sampling probabilities that keep a ``budget`` fraction of tokens and meet the margins.

    Sampling is without replacement, so a value may have too few tokens for its target. All its
    documents are then kept and the shortfall is redistributed to the other values. The deviation is
    logged and reported in ``Mixture.miss``. Null or negative token counts are treated as 0.
    """
    if not margins or not 0 < budget <= 1:
        raise ValueError("a mixture needs a margin, and a budget above 0 and at most 1")
    token_sum = F.sum(greatest(tokens, lit(0))).cast("double").alias("tokens")
    cell_totals, metrics = materialize_with_metrics(
        docs.groupBy(_cell_key(margins).alias("cell")).agg(token_sum),
        tokens=F.sum("tokens"),
        size=F.sum(octet_length(array_join("cell", "")) + CELL_BYTES),
    )
    size_bytes = metrics["size"] or 0
    if not metrics["tokens"]:
        cell_probabilities = cell_totals.select(
            "cell", lit(float(budget)).alias("probability")
        )
        return Mixture(margins, cell_probabilities, size_bytes, 0.0)

    cells = cell_totals.select(
        "cell", (col("tokens") / (budget * metrics["tokens"])).alias("supply")
    )
    if size_bytes <= MEMORY_BYTES:
        cell_probabilities, max_error = _fit_in_memory(cells, margins)
    else:
        cell_probabilities, max_error = _fit_distributed(cells, margins, budget)
    if max_error > 1e-3:
        log.warning(
            "the corpus cannot meet all targets; one is off by %.3f of the budget",
            max_error,
        )
    return Mixture(margins, cell_probabilities, size_bytes, max_error)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return the sampled rows with all their columns and their sampling ``probability``.

    Sampling is deterministic in the seed, id and text, so every run selects the same rows and
    duplicate rows are kept or dropped together. Null, empty and long texts get no special handling.
    Rows in cells not seen during calibration are dropped. An empty input gives an empty result.
    """
    rows = docs.drop("probability").select(
        struct("*").alias("row"),
        _cell_key(mixture.margins).alias("cell"),
        deterministic_uniform(lit(seed), "doc_id", "text").alias("draw"),
    )
    cell_probabilities = with_join_hint(mixture.chances, mixture.size_bytes)
    sampled = rows.join(cell_probabilities, "cell").filter(
        col("draw") < col("probability")
    )
    return sampled.select("row.*", "probability")


def rake(
    cells: np.ndarray, supply: np.ndarray, targets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the fraction of each cell's supply to sample so the marginal sums match the targets.

    Each iteration rescales one margin at a time. Fractions are capped at 1.
    """
    margins = [
        (codes, _cap_targets_to_supply(target, np.bincount(codes, supply, len(target))))
        for codes, target in zip(cells.T, targets, strict=True)
    ]
    weights = np.full(len(cells), 1 / supply.sum())
    for _ in range(MAX_ITERATIONS):
        previous = np.minimum(weights, 1)
        for codes, target in margins:
            marginals = np.bincount(codes, supply * np.minimum(weights, 1), len(target))
            factors = np.divide(
                target, marginals, out=np.ones(len(target)), where=marginals > 0
            )
            weights = np.minimum(weights * factors[codes], MAX_SCALING_FACTOR)
        if np.abs(np.minimum(weights, 1) - previous).max() < TOLERANCE**2:
            break
    return np.minimum(weights, 1)


def _infer_topic() -> Column:
    def first_match(text: Column) -> Column:
        matches = (
            when(reduce(operator.or_, map(text.contains, phrases)), topic)
            for topic, phrases in TOPIC_PHRASES.items()
        )
        return coalesce(*matches, lit("general"))

    return transform(array(lower("text")), first_match)[0]


def _cap_targets_to_supply(target: np.ndarray, supply: np.ndarray) -> np.ndarray:
    """Cap each target at its supply and redistribute the excess proportionally to the others."""
    total = target.sum()
    is_capped = np.zeros(len(target), bool)
    while (target > supply).any():
        is_capped |= target > supply
        uncapped_total = target[~is_capped].sum()
        scale = (
            (total - supply[is_capped].sum()) / uncapped_total if uncapped_total else 0
        )
        target = np.where(is_capped, supply, target * scale)
    return target


def _target_shares(margin: Margin, supply: np.ndarray) -> np.ndarray:
    if margin.shares is not None:
        return np.array(
            [max(1 - sum(margin.shares.values()), 0), *margin.shares.values()], float
        )
    smoothed = np.where(supply > 0, supply**margin.exponent, 0)
    return smoothed / smoothed.sum()


def _fit_in_memory(
    cells: DataFrame, margins: Sequence[Margin]
) -> tuple[DataFrame, float]:
    """Rake on the driver, returning each cell's ``probability`` and the maximum target error."""
    table = cells.orderBy("cell").toArrow()
    values = table["cell"].combine_chunks().flatten()
    supply = table["supply"].to_numpy()
    margin_codes, targets = [], []
    for index, margin in enumerate(margins):
        categories = pa.array([None, *(margin.shares or {})], values.type)
        column = values.take(np.arange(index, len(values), len(margins)))
        encoded = pa.concat_arrays([categories, column]).dictionary_encode(
            null_encoding="encode"
        )
        codes = encoded.indices.to_numpy()[len(categories) :]
        margin_codes.append(codes)
        targets.append(
            _target_shares(margin, np.bincount(codes, supply, len(encoded.dictionary)))
        )
    probabilities = rake(np.array(margin_codes, np.int64).T, supply, targets)
    max_error = max(
        np.abs(np.bincount(codes, supply * probabilities, len(target)) - target).max()
        for codes, target in zip(margin_codes, targets, strict=True)
    )
    cell_probabilities = pa.table({"cell": table["cell"], "probability": probabilities})
    return cells.sparkSession.createDataFrame(cell_probabilities), float(max_error)


def _fit_distributed(
    cells: DataFrame, margins: Sequence[Margin], budget: float
) -> tuple[DataFrame, float]:
    """Run the ``rake`` algorithm in Spark, matching ``_fit_in_memory`` for any number of cells."""
    spark = cells.sparkSession
    probability = least("weight", lit(1.0))
    # Wrap each value in a single-element array to make the join key null-safe.
    values = [
        F.slice("cell", index + 1, 1).alias("value") for index in range(len(margins))
    ]
    targets = [
        _build_target_table(
            margin, cells.groupBy(value).agg(F.sum("supply").alias("supply"))
        )
        for margin, value in zip(margins, values, strict=True)
    ]

    def join_marginals(cells: DataFrame, value: Column, target: DataFrame) -> DataFrame:
        marginals = cells.groupBy(value).agg(
            F.sum(col("supply") * probability).alias("reached")
        )
        return target.join(marginals, "value", "left").fillna(0.0, "reached")

    factor = coalesce(try_divide("reachable", "reached"), lit(1.0)).alias("factor")
    weight = least(col("weight") * col("factor"), lit(MAX_SCALING_FACTOR)).alias(
        "weight"
    )
    cells, scratch_path, checkpoints = (
        cells.withColumn("weight", lit(float(budget))),
        new_scratch_path(spark),
        [],
    )
    for _ in range(MAX_ITERATIONS):
        cells = cells.withColumn("before", probability)
        for value, target in zip(values, targets, strict=True):
            factors = join_marginals(cells, value, target).select("value", factor)
            scaled = cells.select("*", value).join(factors, "value")
            scaled = scaled.select("cell", "supply", "before", weight)
            checkpoints.append(TempFolder(spark, scratch_path))
            scaled.write.parquet(checkpoints[-1].path)
            cells = spark.read.schema(scaled.schema).parquet(checkpoints[-1].path)
            if len(checkpoints) > 1:
                checkpoints.pop(0).remove()
        if (
            cells.agg(F.max(F.abs(probability - col("before")))).first()[0]
            < TOLERANCE**2
        ):
            break
    max_error_expr = F.max(F.abs(col("reached") - col("target")))
    max_error = max(
        join_marginals(cells, value, target).agg(max_error_expr).first()[0]
        for value, target in zip(values, targets, strict=True)
    )
    return cells.select("cell", probability.alias("probability")), max_error


def _build_target_table(margin: Margin, supplies: DataFrame) -> DataFrame:
    """Return each ``value``'s ``target`` and its feasible counterpart, ``reachable``.

    ``reachable`` matches the result of ``_cap_targets_to_supply``.
    """
    supply, target = col("supply"), col("target")
    if margin.shares is None:
        smoothed = when(supply > 0, supply**margin.exponent).otherwise(0.0)
        share = smoothed / supplies.agg(F.sum(smoothed)).first()[0]
        targets = supplies.withColumn("target", share)
    else:
        categories = pa.array(
            [[name] for name in (None, *margin.shares)], pa.list_(pa.string())
        )
        explicit_targets = pa.table(
            {"value": categories, "target": _target_shares(margin, np.zeros(0))}
        )
        targets = supplies.join(
            supplies.sparkSession.createDataFrame(explicit_targets), "value", "full"
        )
    targets, metrics = materialize_with_metrics(
        targets.fillna(0.0), total=F.sum(target)
    )
    scale, prev_num_capped = 1.0, 0
    while True:
        is_capped = target * scale > supply
        num_capped, capped_supply, uncapped_total = targets.agg(
            count_if(is_capped),
            F.sum(when(is_capped, supply)),
            F.sum(when(~is_capped, target)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_total:
            feasible_target = least(target * scale, supply).alias("reachable")
            return targets.select("value", "target", feasible_target)
        scale = (metrics["total"] - capped_supply) / uncapped_total
        prev_num_capped = num_capped


def _cell_key(margins: Sequence[Margin]) -> Column:
    def margin_value(margin: Margin) -> Column:
        value = col(margin.column).cast("string")
        return (
            value
            if margin.shares is None
            else when(value.isin(list(margin.shares)), value)
        )

    return array(*map(margin_value, margins))
