"""A spatial index that maps a location to a few candidates for its nearest center."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, get, lit

from kerbside.model import ClusterModel

# Parallel array columns holding each row's candidate centers.
CANDIDATE_COLUMNS = ("_cids", "_lats", "_lons")

# Refinement stops before the total candidate count could exceed this, to bound the broadcast size.
MAX_ENTRIES = 2_000_000

# Subdivisions per axis and maximum depth for splitting cells that have too many candidates.
_SUBDIVISION_BITS = 2
_SUBDIVISIONS = 2**_SUBDIVISION_BITS
_MAX_LEVELS = 8
_MIN_SPREAD = 1e-4
_CORNERS = np.array([(0, 0), (0, 1), (1, 0), (1, 1)])
# Well above floating-point error, so rounding never causes a center to be pruned.
_TOLERANCE = 1e-9


class _Entries(NamedTuple):
    """(cell, candidate center) pairs as parallel arrays, sorted by cell and then by center."""

    cell: np.ndarray
    row_and_column: np.ndarray
    center: np.ndarray

    def take(self, selection: np.ndarray) -> _Entries:
        return _Entries(*(values[selection] for values in self))


class CenterGrid:
    """An adaptive grid over the whole plane that subdivides cells exceeding ``target_candidates``.

    An offset ``p`` from the centers' midpoint, in units of their spread, is mapped to the square
    ``[-1, 1]^2`` as ``p / (1 + max|p|)``, and that square is divided into cells. Far from the
    centers the cells are narrow wedges, so outliers have as few candidates as other pickups.

    The lookup is exact: a center is pruned from a cell only when another is strictly nearer at
    every point in the cell.
    """

    def __init__(self, model: ClusterModel, target_candidates: int = 6) -> None:
        # Deduplicate centers by location: ties go to the first one, which has the lowest cid.
        unique_indices = np.sort(np.unique(model.points, axis=0, return_index=True)[1])
        self._points = model.points[unique_indices]
        self._cids = np.array(model.cids)[unique_indices]
        self._middle, self._spread = _midpoint_and_spread(self._points)

        # Per level and cell: its index among the subdivided cells, or -1 - shortlist id for a leaf.
        self._levels: list[np.ndarray] = []
        self._shortlists: dict[tuple[int, ...], int] = {}
        count = len(unique_indices)
        to_split = _Entries(
            np.zeros(count, int), np.zeros((count, 2), int), np.arange(count)
        )
        while len(to_split.cell):
            to_split = self._add_level(to_split, target_candidates)

    def __len__(self) -> int:
        return sum(map(len, self._shortlists))

    @property
    def most_candidates(self) -> int:
        """The length of the longest shortlist."""
        return max(map(len, self._shortlists))

    def with_shortlist(self, df: DataFrame) -> DataFrame:
        """Add the ``_shortlist`` id for ``lat, lon``. Invalid locations get an arbitrary id."""
        with_cell = df.withColumns({**self._finest_cell(), "_cell": lit(0)})
        for level, links in enumerate(self._levels, start=1):
            shift = _SUBDIVISION_BITS * (len(self._levels) - level)
            row, column = (
                f"(({name} >> {shift}) & {_SUBDIVISIONS - 1})"
                for name in ("_row", "_column")
            )
            subcell = expr(
                f"(_cell * {_SUBDIVISIONS} + {row}) * {_SUBDIVISIONS} + {column}"
            )
            # Use a scalar subquery: an array literal this long takes seconds to build and analyze.
            lookup = df.sparkSession.createDataFrame(
                pa.table({"links": [links]})
            ).scalar()
            # Leaf cells are negative, so the lookup returns null and they keep their value.
            with_cell = with_cell.withColumn(
                "_cell", coalesce(get(lookup, subcell), "_cell")
            )
        return with_cell.withColumn("_shortlist", -1 - col("_cell")).drop(
            "_row", "_column", "_cell"
        )

    def candidates(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``_shortlist`` with :data:`CANDIDATE_COLUMNS` arrays sorted by cid."""
        center_indices = np.concatenate(list(self._shortlists))
        offsets = np.cumsum([0, *map(len, self._shortlists)])
        values = (self._cids[center_indices], *self._points[center_indices].T)
        arrays = [pa.ListArray.from_arrays(offsets, column) for column in values]
        shortlist_ids = np.arange(len(self._shortlists), dtype=np.int32)
        return spark.createDataFrame(
            pa.table([shortlist_ids, *arrays], ["_shortlist", *CANDIDATE_COLUMNS])
        )

    def _finest_cell(self) -> dict[str, Column]:
        """Return expressions for a location's ``_row`` and ``_column`` at the finest resolution."""
        side = _SUBDIVISIONS ** len(self._levels)
        dlat = f"(lat - ({self._middle[0]}D))"
        dlon = f"(lon - ({self._middle[1]}D))"
        denominator = f"({self._spread}D + greatest(abs({dlat}), abs({dlon})))"

        def to_grid_index(offset: str) -> Column:
            position = f"floor(({offset} / {denominator} + 1) * {side // 2})"
            return expr(f"int(greatest(least({position}, {side - 1}), 0))")

        return {"_row": to_grid_index(dlat), "_column": to_grid_index(dlon)}

    def _add_level(self, to_split: _Entries, target_candidates: int) -> _Entries:
        """Subdivide the given cells and return the subcells that need further splitting."""
        level = len(self._levels) + 1
        entries = self._without_beaten(
            _subdivide_cells(to_split), side=_SUBDIVISIONS**level
        )
        sizes = np.bincount(entries.cell)
        needs_split = sizes > target_candidates
        next_size = (
            len(self) + sizes.sum() + sizes[needs_split].sum() * _SUBDIVISIONS**2
        )
        # More cells to split than centers means subdivision is failing to separate some centers.
        if (
            level == _MAX_LEVELS
            or next_size > MAX_ENTRIES
            or needs_split.sum() > len(self._points)
        ):
            needs_split[:] = False

        links = np.cumsum(needs_split) - 1
        ends = np.cumsum(sizes)
        center_indices = entries.center.tolist()
        for cell in np.flatnonzero(~needs_split):
            shortlist = tuple(center_indices[ends[cell] - sizes[cell] : ends[cell]])
            links[cell] = -1 - self._shortlists.setdefault(
                shortlist, len(self._shortlists)
            )
        self._levels.append(links.astype(np.int32))
        return entries._replace(cell=links[entries.cell]).take(
            needs_split[entries.cell]
        )

    def _without_beaten(self, entries: _Entries, side: int) -> _Entries:
        """Prune candidates dominated at all four corners by the center nearest to one corner."""
        scores = np.array([self._scores(entries, corner, side) for corner in _CORNERS])
        starts = np.flatnonzero(np.diff(entries.cell, prepend=-1))
        keep_mask = np.ones(len(entries.cell), dtype=bool)
        for corner_scores in scores:
            min_indices = np.flatnonzero(
                corner_scores
                == np.minimum.reduceat(corner_scores, starts)[entries.cell]
            )
            nearest = min_indices[np.searchsorted(min_indices, starts)][entries.cell]
            keep_mask &= (scores <= scores[:, nearest] + _TOLERANCE).any(axis=0)
        return entries.take(keep_mask)

    def _scores(self, entries: _Entries, corner: np.ndarray, side: int) -> np.ndarray:
        """Return scores that rank each cell's candidates by distance from the given corner.

        For a corner ``p`` and a center ``c`` the score is ``|c|^2 - 2 p.c``, multiplied by the
        grid's scale factor at ``p`` so that it stays finite for corners at infinity.
        """
        corner_y, corner_x = ((entries.row_and_column + corner) * 2 / side - 1).T
        scale = 1 - np.maximum(np.abs(corner_y), np.abs(corner_x))
        lat, lon = (self._points - self._middle)[entries.center].T
        return scale * (lat**2 + lon**2) - 2 * self._spread * (
            corner_y * lat + corner_x * lon
        )


def _midpoint_and_spread(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the midpoint and spread, rounded so most training iterations reuse generated code."""
    median = np.median(points, axis=0)
    spread = 2.0 ** round(math.log2(2 * np.abs(points - median).mean() + _MIN_SPREAD))
    return np.round(2 * median / spread) * spread / 2, spread


def _subdivide_cells(entries: _Entries) -> _Entries:
    """Split each cell into subcells that inherit all of its candidates."""
    subcells = np.arange(_SUBDIVISIONS**2)
    cells = (entries.cell[:, None] * len(subcells) + subcells).ravel()
    coords = entries.row_and_column[:, None] * _SUBDIVISIONS + np.column_stack(
        np.divmod(subcells, _SUBDIVISIONS)
    )
    subdivided = _Entries(
        cells, coords.reshape(-1, 2), entries.center.repeat(len(subcells))
    )
    return subdivided.take(np.argsort(cells, kind="stable"))
