"""A spatial mask that maps grid cells to regions or other areas."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from cropsky.functions.coordinates import POINTS_PER_DEGREE
from cropsky.operators.joins import (
    add_salt,
    find_hot_keys,
    fits_broadcast,
    estimate_row_bytes,
)
from cropsky.operators.spans import compute_interior_spans, explode_spans, span_width
from cropsky.schemas import CELL_KEY, REGION_KEY
from cropsky.workspace import materialize_with_metrics

POINT_BYTES_PER_TASK = 64 << 20
CROWDED_AREAS = 1_000


class Mask:
    """The lattice points of a set of areas, computed once and sized to choose a join strategy.

    A cell belongs to an area when it lies exactly at one of its points. Areas may share points.

    Args:
        spans: Spans that do not overlap within an area.
        keys: The string columns that identify an area.
    """

    def __init__(self, spans: DataFrame, keys: Sequence[str] = REGION_KEY):
        self.keys = list(keys)
        area_points = (
            F.sum(span_width()).over(Window.partitionBy(*keys)).alias("points")
        )
        self.spans, metrics = materialize_with_metrics(
            spans.select(*keys, "row", "west", "east", area_points),
            size=F.sum(span_width() * estimate_row_bytes(keys)),
            south=F.min("row") / POINTS_PER_DEGREE,
            north=F.max("row") / POINTS_PER_DEGREE,
        )
        self._size_bytes = metrics["size"] or 0
        self._in_band = col("lat").between(metrics["south"], metrics["north"])
        num_partitions = self._size_bytes // POINT_BYTES_PER_TASK + 1
        self._points = explode_spans(
            self.spans
            if num_partitions == 1
            else self.spans.repartition(num_partitions)
        )

    @classmethod
    def of_rings(cls, rings: DataFrame) -> "Mask":
        """Build a mask from the points strictly inside each region's ring."""
        return cls(compute_interior_spans(rings))

    def points(self) -> DataFrame:
        """Return one row per area and point, with the area's number of ``points``."""
        return self._points

    def clip(self, cells: DataFrame) -> DataFrame:
        """Filter ``cells`` to those inside any area, without shuffling them.

        The distinct points can always be broadcast: the whole lattice has 721 x 1,441 of them.
        """
        points = self.points().select(*CELL_KEY)
        if not fits_broadcast(self._size_bytes):
            points = points.distinct()
        return cells.filter(self._in_band).join(
            broadcast(points), CELL_KEY, "left_semi"
        )

    def attach(self, cells: DataFrame) -> DataFrame:
        """Join each row to every area containing its cell, adding the area's keys and ``points``.

        If the mask is too large to broadcast, cells in many areas are salted to avoid skew.
        """
        if fits_broadcast(self._size_bytes):
            return cells.join(broadcast(self.points()), CELL_KEY)
        if self._is_crowded is None:
            return cells.join(self.points().hint("merge"), CELL_KEY)
        points, cells = add_salt(self.points(), cells, self._is_crowded, self.keys)
        return cells.join(points.hint("merge"), [*CELL_KEY, "salt"]).drop("salt")

    @cached_property
    def _is_crowded(self) -> Column | None:
        # Equal coordinates produce the same hash only if they have the same type.
        coordinates = [col(name).cast("double") for name in CELL_KEY]
        return find_hot_keys(self.points(), coordinates, CROWDED_AREAS)
