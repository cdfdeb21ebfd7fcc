"""Exact nearest-neighbor search and density-based clustering of ``id, lat, lng`` points.

Points are joined through a hierarchical grid that subdivides crowded (over-capacity) cells.
Point-to-point comparisons happen only in leaf cells. Crowded cells are pruned or counted in
aggregate using their bounding box, which avoids an all-pairs comparison in dense city centers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.geo import cartesian_m, chord_m, haversine_m
from perkmill.operators.components import connected_components
from perkmill.operators.joins import lookup_join, salted_join
from perkmill.operators.rows import union_by_name, top_per_group
from perkmill.sources.scratch import materialize, materialize_and_measure

CELL_CAPACITY = 48

_AXES = "xyz"
_BBOX_COLUMNS = [f"{bound}_{axis}" for axis in _AXES for bound in ("min", "max")]
_CELL_SUMMARY_COLUMNS = ["parent", "cell", "cell_weight", "only_unit", *_BBOX_COLUMNS]
_SPLITS_PER_AXIS = 4
# At this depth a cell's width is a ten-millionth of the radius, so further splits do not help.
_MAX_DEPTH = 12
# Well above the coordinate error. Pairs within this margin of the radius are checked individually.
_MARGIN_M = 1e-5


def _euclidean_distance_sql(delta_template: str) -> str:
    """Build SQL for a 3D Euclidean distance from a template for the delta along axis ``{a}``."""
    deltas = (delta_template.format(a=axis) for axis in _AXES)
    return f"sqrt({' + '.join(f'({delta}) * ({delta})' for delta in deltas)})"


_MIN_BBOX_DISTANCE = _euclidean_distance_sql(
    "greatest(min_{a} - {a}, {a} - max_{a}, 0)"
)
_MAX_BBOX_DISTANCE = _euclidean_distance_sql("greatest({a} - min_{a}, max_{a} - {a})")
_MEMBER_DISTANCE = _euclidean_distance_sql("{a} - member.{a}")

_INTERSECTS_CELL = f"{_MIN_BBOX_DISTANCE} <= reach + {_MARGIN_M}"
_COVERS_CELL = f"only_unit is not null and {_MAX_BBOX_DISTANCE} <= reach - {_MARGIN_M}"


def find_nearest_neighbors(points: DataFrame, k: int, radius_m: float) -> DataFrame:
    """Find each point's ``k`` nearest neighbors within the radius, excluding the point itself.

    Returns ``id, neighbor_no, neighbor_id, distance_m``. Distance ties are broken by the lowest id.
    """
    points = materialize(points)
    coord_cols = ["lat", "lng"]
    # Among points with identical coordinates, only those with the lowest ids can be neighbors.
    eligible = top_per_group(points, coord_cols, ["id"], k + 1, "seat")
    grid = _SpatialGrid(
        eligible.selectExpr("*", "id as unit", "1 as weight"), radius_m, enough=k + 1
    )
    candidates = grid.search(F.col("seat") == 1).select(
        *coord_cols, "distance_m", "near_unit"
    )
    nearest = top_per_group(
        candidates, coord_cols, ["distance_m", "near_unit"], k + 1, "seat"
    )
    neighbor_lists = nearest.groupBy(coord_cols).agg(
        F.sort_array(F.collect_list(F.struct("distance_m", "near_unit"))).alias(
            "closest"
        )
    )
    neighbors = F.slice(
        F.filter("closest", lambda entry: entry["near_unit"] != F.col("id")), 1, k
    )
    return (
        lookup_join(points, neighbor_lists, coord_cols, "inner")
        .select("id", F.posexplode(neighbors).alias("index", "near"))
        .selectExpr(
            "id",
            "index + 1 as neighbor_no",
            "near.near_unit as neighbor_id",
            "near.distance_m",
        )
    )


def cluster_dbscan(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Run DBSCAN and return ``id, n_near, role, cluster_id``; role is 'core', 'border' or 'noise'.

    A cluster's id is its lowest core point id. Border points take the lowest adjacent cluster id.
    """
    points = materialize(points)
    coord_cols = ["lat", "lng"]
    neighbors = materialize(
        _SpatialGrid(_build_cluster_units(points, radius_m, min_points), radius_m)
        .search(F.lit(True))
        .groupBy(*coord_cols, "unit", "near_unit")
        .agg(F.sum("near_weight").alias("near_weight"))
    )
    densities = neighbors.groupBy(*coord_cols, "unit").agg(
        F.sum("near_weight").alias("n_near")
    )
    core_units = (
        densities.filter(F.col("n_near") >= min_points).select("unit").distinct()
    )
    edges = neighbors.select("unit", "near_unit").filter("unit <= near_unit").distinct()
    for endpoint in ("unit", "near_unit"):
        edges = edges.join(core_units.toDF(endpoint), endpoint, "left_semi")

    components = connected_components(edges.toDF("src", "dst"))
    cluster_ids = components.groupBy("component").agg(F.min("node").alias("cluster_id"))
    clusters = lookup_join(components, cluster_ids, ["component"])
    summaries = (
        lookup_join(
            neighbors,
            clusters.selectExpr("node as near_unit", "cluster_id"),
            ["near_unit"],
        )
        .groupBy(coord_cols)
        .agg(
            F.sum("near_weight").alias("n_near"),
            F.min("cluster_id").alias("cluster_id"),
        )
    )
    role = (
        F.when(F.col("n_near") >= min_points, "core")
        .when(F.isnotnull("cluster_id"), "border")
        .otherwise("noise")
    )
    labeled_points = lookup_join(points, summaries, coord_cols)
    return labeled_points.select("id", "n_near", role.alias("role"), "cluster_id")


def _build_cluster_units(
    points: DataFrame, radius_m: float, min_points: int
) -> DataFrame:
    """Return one weighted row per position, with ``unit`` as its node id in the cluster graph.

    All points in a cell half a radius wide are mutual neighbors. If there are at least
    ``min_points``, they are core points of one cluster and are merged into one unit, which bounds
    each unit's degree. These cells align with the grid at depth one, so no smaller cell spans two
    units, and in dense areas every cell fully within the search radius is counted in aggregate.
    """
    sites = (
        points.groupBy("lat", "lng")
        .agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        .withColumns(cartesian_m("lat", "lng"))
        .withColumn("cell", _cell_index(_root_cell_width(radius_m) / _SPLITS_PER_AXIS))
    )
    dense_cells = (
        sites.groupBy("cell")
        .agg(F.min("id").alias("unit"), F.sum("weight").alias("n"))
        .filter(F.col("n") >= min_points)
    )
    return lookup_join(sites, dense_cells, ["cell"]).selectExpr(
        "lat", "lng", "weight", "coalesce(unit, id) as unit"
    )


def _root_cell_width(radius_m: float) -> float:
    """Return the padded search diameter, so a search overlaps at most two root cells per axis."""
    return 2 * (chord_m(radius_m) + 2 * _MARGIN_M)


def _cell_index(width: float) -> Column:
    return F.array(*(F.floor(F.col(axis) / width) for axis in _AXES))


class _SpatialGrid:
    """A hierarchical grid index over ``sites``, which has the columns ``lat, lng, unit, weight``.

    If ``enough`` is set, only that many nearest sites are needed, so each site's search radius
    (``reach``) shrinks to cover the smallest enclosing cell with at least that many sites.
    """

    def __init__(self, sites: DataFrame, radius_m: float, enough: int | None = None):
        self.radius_m = radius_m
        self.width = _root_cell_width(radius_m)
        self.levels: list[DataFrame] = []

        sites = sites.withColumns(
            {**cartesian_m("lat", "lng"), "reach": F.lit(chord_m(radius_m))}
        )
        sites = sites.withColumn("parent", _cell_index(self.width))
        for depth in range(_MAX_DEPTH + 1):
            level = self._place(sites, depth)
            if enough:
                radius_sql = f"if(n_sites >= {enough}, least(reach, {_MAX_BBOX_DISTANCE}), reach)"
                level = level.withColumn("reach", F.expr(radius_sql))
            level, n_crowded = materialize_and_measure(level, F.count_if("is_crowded"))
            self.levels.append(level)
            if not n_crowded:
                break
            sites = (
                level.filter("is_crowded")
                .withColumn("parent", level.cell)
                .select(sites.columns)
            )

    def _place(self, sites: DataFrame, depth: int) -> DataFrame:
        """Assign each site to a cell at ``depth`` and add that cell's statistics."""
        indexed_sites = sites.withColumn(
            "cell", _cell_index(self.width / _SPLITS_PER_AXIS**depth)
        )
        cell_stats = indexed_sites.groupBy("cell").agg(
            F.expr("count(*) as n_sites"),
            F.expr(
                f"count(*) > {CELL_CAPACITY} and {depth < _MAX_DEPTH} as is_crowded"
            ),
            F.expr("sum(weight) as cell_weight"),
            F.expr("if(min(unit) = max(unit), min(unit), null) as only_unit"),
            *(
                F.expr(f"{bound}({a}) as {bound}_{a}")
                for a in _AXES
                for bound in ("min", "max")
            ),
        )
        return lookup_join(indexed_sites, cell_stats, ["cell"])

    def search(self, is_probe: Column) -> DataFrame:
        """Find neighbors of the sites matching ``is_probe`` as ``near_unit, near_weight, distance_m``.

        A single-unit cell fully within the search radius yields one row for all its sites.
        """
        probe_cols = ["lat", "lng", "unit", *_AXES, "reach"]
        probes = union_by_name(
            *(level.filter(~F.col("is_crowded") & is_probe) for level in self.levels)
        )
        frontier = self._with_root_cells(probes.select(probe_cols))
        results = []
        for depth, level in enumerate(self.levels):
            results.append(
                self._compare(self._meet(frontier, _build_leaf_cells(level), depth))
            )
            if level is self.levels[-1]:
                break
            crowded_cells = (
                level.filter("is_crowded").select(_CELL_SUMMARY_COLUMNS).distinct()
            )
            intersections = materialize(
                self._meet(frontier, crowded_cells, depth).selectExpr(
                    *probe_cols,
                    "cell",
                    "cell_weight",
                    "only_unit",
                    f"{_COVERS_CELL} as is_covered",
                )
            )
            results.append(
                intersections.filter("is_covered").selectExpr(
                    "lat",
                    "lng",
                    "unit",
                    "only_unit as near_unit",
                    "cell_weight as near_weight",
                )
            )
            frontier = intersections.filter("not is_covered").selectExpr(
                *probe_cols, "cell as parent"
            )
        return union_by_name(*results)

    @staticmethod
    def _meet(frontier: DataFrame, cells: DataFrame, depth: int) -> DataFrame:
        """Join probes to the cells their search radius intersects. Root cells have unique join keys."""
        if depth == 0:
            return lookup_join(frontier, cells, ["parent"], "inner").filter(
                _INTERSECTS_CELL
            )
        return salted_join(frontier, cells, ["parent"]).filter(_INTERSECTS_CELL)

    def _with_root_cells(self, probes: DataFrame) -> DataFrame:
        index_cols = [f"step_{axis}" for axis in _AXES]
        extent = F.col("reach") + _MARGIN_M
        for axis, index_col in zip(_AXES, index_cols):
            bounds = (
                F.floor((F.col(axis) + sign * extent) / self.width) for sign in (-1, 1)
            )
            probes = probes.withColumn(index_col, F.explode(F.sequence(*bounds)))
        return probes.withColumn("parent", F.array(*index_cols)).drop(*index_cols)

    def _compare(self, intersections: DataFrame) -> DataFrame:
        """Compare probes with the sites in intersecting leaf cells and keep those within range."""
        distance = haversine_m(*map(F.col, ["lat", "lng", "member.lat", "member.lng"]))
        # Chord distance is cheap and resolves all pairs except those right at the radius.
        is_within_radius = (
            F.when(F.expr(f"{_MEMBER_DISTANCE} > reach + {_MARGIN_M}"), False)
            .when(F.expr(_MEMBER_DISTANCE) < chord_m(self.radius_m) - _MARGIN_M, True)
            .otherwise(distance <= self.radius_m)
        )
        return (
            intersections.withColumn(
                "member", F.explode(F.expr(f"if({_COVERS_CELL}, as_one, members)"))
            )
            .filter(is_within_radius)
            .withColumns(
                {
                    "near_unit": F.col("member.unit"),
                    "near_weight": F.col("member.weight"),
                    "distance_m": distance,
                }
            )
            .select("lat", "lng", "unit", "near_unit", "near_weight", "distance_m")
        )


def _build_leaf_cells(level: DataFrame) -> DataFrame:
    """Return leaf cells with their ``members`` and ``as_one``, one member with the total weight."""
    members = F.collect_list(F.struct("lat", "lng", *_AXES, "unit", "weight")).alias(
        "members"
    )
    representative = F.array(
        F.col("members")[0].withField("weight", F.col("cell_weight"))
    )
    cells = level.filter("not is_crowded").groupBy(_CELL_SUMMARY_COLUMNS).agg(members)
    return cells.withColumn("as_one", representative)
