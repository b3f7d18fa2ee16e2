"""Exact geospatial radius searches that scale to dense areas.

Points are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special
handling. They are indexed in a grid of cubic cells twice as wide as the radius, so a search starts
from eight cells. A sparse cell stores its points. A dense cell is recursively split into child
cells, each with a bounding box and aggregates. A search joins one level at a time and expands only
the boxes it cannot resolve from their aggregates. No join key matches more than 64 rows, which
avoids pairwise comparison in dense areas.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.geo import EARTH_RADIUS_KM
from perkmill.operators.components import connected_components
from perkmill.operators.keyed import having_key, anti_join, union_all
from perkmill.plans.lineage import materialize, materialize_counted
from perkmill.plans.sizing import broadcast_if_small, fixed_partition_count
from perkmill.plans.skew import skew_join

AXES = ("x", "y", "z")

_SPLITS_PER_AXIS = 4
_DENSE_CELL_THRESHOLD = _SPLITS_PER_AXIS ** len(AXES)
_MAX_LEVEL = 20
# Compare distances in whole micrometres so that floating-point error does not break ties.
_TICKS_PER_KM = 10**9


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` in km from ``lat`` and ``lng``. Equivalent locations match exactly."""
    parallel_radius = f"IF(abs(lat) = 90, 0, {EARTH_RADIUS_KM}D * cos(radians(lat)))"
    lng_radians = "radians(IF(lng = -180, 180, lng))"
    return df.selectExpr(
        "*",
        f"{parallel_radius} * cos({lng_radians}) AS x",
        f"{parallel_radius} * sin({lng_radians}) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(lat)) AS z",
    )


def sum_weights_within_radius(
    points: DataFrame, radius_km: float, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``nearby`` for each point: the total ``weight`` within the radius, including its own.

    ``points`` must be unique by position and ``scope`` columns. Only points with the same scope are
    summed, using null-safe equality.
    """
    grid = _Grid(materialize(points, "spots"), radius_km, scope)
    partial_sums = grid.search(
        grid.points.select(*scope, *AXES),
        gather=f"sum(weight) FILTER (WHERE far <= {grid.chord})",
        opens=f"far > {grid.chord}",
    )
    return partial_sums.groupBy(*scope, *AXES).agg(F.expr("sum(found) AS nearby"))


def find_nearest_within_radius(
    queries: DataFrame,
    points: DataFrame,
    radius_km: float,
    differing_in: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct ``queries`` with a ``nearest`` struct: the closest point in the radius.

    Ties are broken by the point's other columns, ascending, and only a few points may share a
    position. A point is excluded if it equals the query in any ``differing_in`` column; nulls never
    compare equal.
    """
    fields = ", ".join([*points.drop(*AXES).columns, *AXES])
    tagged = points.selectExpr(
        *AXES,
        "1L AS weight",
        f"struct({fields}) AS point",
        *[f"struct({name} AS value) AS {name}" for name in differing_in],
    )
    grid = _Grid(
        materialize(tagged, "points"), radius_km, tags=["point", *differing_in]
    )

    def candidate_sql(point: str) -> str:
        distance = _distance_sql(point)
        conditions = [f"({point}.{name} = {name}) IS NOT TRUE" for name in differing_in]
        eligible = " AND ".join([f"{distance} <= {grid.chord}", *conditions])
        sort_key = (
            f"struct(rint({distance} * {_TICKS_PER_KM}) AS ticks, {point} AS point)"
        )
        return f"IF({eligible}, {sort_key}, NULL)"

    box_conditions = [
        f"(min_{n}.value = {n} AND max_{n}.value = {n}) IS NOT TRUE"
        for n in differing_in
    ]
    candidates = grid.search(
        queries,
        gather=f"min(least({candidate_sql('min_point')}, {candidate_sql('max_point')}))",
        opens=" AND ".join(["true", *box_conditions]),
        reach=f"least(reach, (found.ticks + 1) / {_TICKS_PER_KM})",
    )
    return (
        union_all([queries, candidates])
        .groupBy(*queries.columns)
        .agg(F.expr("min(found).point AS nearest"))
    )


def with_cluster(df: DataFrame, radius_km: float) -> DataFrame:
    """Add a ``cluster`` label using single-linkage clustering, with the radius as the threshold.

    All points in a *block*, a cell half as wide as the radius, are already connected. Each position
    therefore needs only one neighbour per nearby block, and the graph's nodes are blocks.
    """
    block_size = _root_cell_size(radius_km) / _SPLITS_PER_AXIS
    with_block = df.withColumn(
        "block", F.expr(f"concat_ws(' ', {_cell_index_sql(block_size)})")
    )
    points = with_block.selectExpr(
        *AXES, "1L AS weight", "struct(block, x, y, z) AS point"
    ).distinct()
    grid = _Grid(materialize(points, "spots"), radius_km, tags=["point"])
    within_radius = f"{_distance_sql('min_point')} <= {grid.chord}"
    is_lower_block = "min_point.block < source"
    neighbours = grid.search(
        grid.points.selectExpr("point.block AS source", *AXES),
        gather=f"collect_set(min_point.block) FILTER (WHERE {is_lower_block} AND {within_radius})",
        opens=is_lower_block,
        note="min_point.block",
        stays_open="NOT array_contains(found, box.note)",
    )
    edges = neighbours.selectExpr("source", "explode(found) AS target").distinct()
    clusters = connected_components(edges).toDF("block", "cluster")
    return (
        skew_join(with_block, clusters, "block")
        .withColumn("cluster", F.coalesce("cluster", "block"))
        .drop("block")
    )


class _Grid:
    """A hierarchical grid index over ``points``, which have a position, a ``weight`` and ``tags``.

    Each row of a level is a point or a bounding box in the cell ``parent``. It holds its bounds,
    its total weight, and ``min_<tag>`` and ``max_<tag>`` for each tag. A box also has ``cube``, the
    join key of its children on the next level.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_km: float,
        scope: Sequence[str] = (),
        tags: Sequence[str] = (),
    ):
        self.points = points
        self.chord = f"{_chord_length(radius_km)!r}D"
        self._side = _root_cell_size(radius_km)
        self._scope = list(scope)
        self._bounded = [*AXES, *tags]
        self._levels = self._build_levels()

    def search(
        self,
        queries: DataFrame,
        gather: str,
        opens: str,
        reach: str = "reach",
        note: str = "0",
        stays_open: str = "true",
    ) -> DataFrame:
        """Return the aggregate ``found`` for each query and level with at least one match.

        All arguments except ``queries`` are SQL expressions. The aggregate ``gather`` and the
        predicate ``opens`` are evaluated on queries joined to index rows, with ``near`` and ``far``
        as the minimum and maximum distance; ``opens`` selects the boxes to expand. Once ``found``
        is computed, ``reach`` can shrink the query's radius and ``stays_open`` can prune a ``box``
        using the ``note`` value stored with it.
        """
        num_partitions = fixed_partition_count(queries.sparkSession)

        def repartition_queries(df: DataFrame) -> DataFrame:
            """Use a fixed partition count, since queries are small but expensive to process."""
            return df.repartition(num_partitions, *queries.columns)

        frontier = repartition_queries(queries).selectExpr(
            "*", f"{self.chord} AS reach", f"explode({self._cubes_around()}) AS parent"
        )
        boxes_sql = f"""collect_list(struct(cube, near, {note} AS note))
                    FILTER (WHERE cube IS NOT NULL AND {opens}) AS boxes"""
        level_results = []
        for level in self._levels:
            matches = (
                skew_join(frontier, broadcast_if_small(level), "parent", "inner")
                .selectExpr(
                    "*",
                    f"{_norm_sql('greatest(min_{0} - {0}, {0} - max_{0}, 0)')} AS near",
                    f"{_norm_sql('greatest({0} - min_{0}, max_{0} - {0})')} AS far",
                )
                .filter("near <= reach")
                .groupBy(*queries.columns, "reach")
                .agg(F.expr(f"{gather} AS found"), F.expr(boxes_sql))
            )
            if level is not self._levels[-1]:
                matches = materialize(matches, "search")
                frontier = (
                    repartition_queries(matches.filter("size(boxes) > 0"))
                    .withColumn("reach", F.expr(reach))
                    .selectExpr("*", "explode(boxes) AS box")
                    .filter(f"box.near <= reach AND {stays_open}")
                    .selectExpr(*queries.columns, "reach", "box.cube AS parent")
                )
            level_results.append(matches.select(*queries.columns, "found"))
        return union_all(level_results)

    def _build_levels(self) -> list[DataFrame]:
        levels, points = [], self.points
        for depth in range(_MAX_LEVEL + 1):
            with_cell = points.withColumn("parent", F.expr(self._key(depth)))
            dense_cells, dense_cell_count = materialize_counted(
                with_cell.groupBy("parent")
                .count()
                .filter(f"count > {_DENSE_CELL_THRESHOLD}"),
                "crowded",
            )
            if not dense_cell_count or depth == _MAX_LEVEL:
                break
            points = materialize(
                having_key(with_cell, dense_cells, ["parent"]), "points"
            )
            boxes = points.groupBy(
                "parent", F.expr(f"{self._key(depth + 1)} AS cube")
            ).agg(
                F.expr("sum(weight) AS weight"),
                *map(F.expr, self._bounds("{end}({name})")),
            )
            leaves = self._listed(anti_join(with_cell, dense_cells, ["parent"]))
            levels.append(materialize(union_all([leaves, boxes]), "level"))
        return [*levels, self._listed(with_cell)]

    def _listed(self, points: DataFrame) -> DataFrame:
        null_cube_sql = "IF(false, parent, NULL) AS cube"
        return points.selectExpr(
            "parent", null_cube_sql, "weight", *self._bounds("{name}")
        )

    def _bounds(self, template: str) -> list[str]:
        return [
            f"{template.format(end=bound, name=name)} AS {bound}_{name}"
            for name in self._bounded
            for bound in ("min", "max")
        ]

    def _key(self, depth: int, offsets: Sequence[float] = (0, 0, 0)) -> str:
        index = f"array({_cell_index_sql(self._side / _SPLITS_PER_AXIS**depth, offsets)}) AS index"
        return f"struct({', '.join([*self._scope, index])})"

    def _cubes_around(self) -> str:
        corners = itertools.product((-0.5, 0.5), repeat=len(AXES))
        return f"array({', '.join(self._key(0, corner) for corner in corners)})"


def _chord_length(radius_km: float) -> float:
    """Convert the great-circle distance ``radius_km`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))


def _root_cell_size(radius_km: float) -> float:
    return 2.001 * _chord_length(radius_km)


def _cell_index_sql(cell_size: float, offsets: Sequence[float] = (0, 0, 0)) -> str:
    return ", ".join(
        f"floor({axis} / {cell_size!r}D + {offset}D)"
        for axis, offset in zip(AXES, offsets)
    )


def _norm_sql(axis_template: str) -> str:
    return (
        f"sqrt({' + '.join(f'pow({axis_template.format(axis)}, 2)' for axis in AXES)})"
    )


def _distance_sql(point: str) -> str:
    return _norm_sql(point + ".{0} - {0}")
