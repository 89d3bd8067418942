"""Exact k-nearest-neighbour search over player profiles, without a cross join.

1. Deduplicate identical profiles so each is queried once, and keep only as many candidates per profile as
   could appear in a result.
2. Sort candidates along a Z-order curve, which mostly preserves locality. Adjacent candidates give each profile
   a search radius that is guaranteed to contain enough neighbours.
3. Probe the cells that overlap the radius, on a grid whose cell size is close to that radius. Dense regions
   therefore use fine grids and sparse regions coarse grids, and no candidate within the radius is missed.
4. Subdivide dense cells on the next finer grid instead of returning their members. A cell's bounding box prunes
   it or shrinks the radius, so an outlier next to a dense cluster is compared only with the cluster's near edge.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.arithmetic import clamp
from courtside.models.profiles import PROFILE_FEATURES
from courtside.scaling.groups import union_all
from courtside.scaling.ranks import top_k_per_group
from courtside.scaling.scans import (
    BLOCK_COLUMN,
    assign_range_blocks,
    repartition_by_block,
)
from courtside.scaling.scratch import Workspace, materialize

# Grid level n has 2**n cells along each axis of the unit cube. The Z-order curve uses the finest grid.
_FINEST_LEVEL = 15

# Candidates on each side along the Z-order curve used to bound the radius, per requested neighbour.
_Z_ORDER_WINDOW = 4

# Cells with more candidates than this are considered dense and are subdivided.
_MAX_CELL_MEMBERS = 64

_CELL_KEYS = ["level", *(f"cell_{axis}" for axis in PROFILE_FEATURES)]

_MAX_DISTANCE = math.sqrt(len(PROFILE_FEATURES))

# Added to every radius so that candidates on the boundary are not lost to floating-point error.
_EPSILON = 1e-12


def _distance(other: Column) -> Column:
    """Return the Euclidean distance between the row's profile and the profile in the ``other`` struct."""
    return F.sqrt(sum((F.col(axis) - other[axis]) ** 2 for axis in PROFILE_FEATURES))


def _z_order() -> Column:
    """Compute the profile's Z-order (Morton) code by interleaving the bits of its cell indices."""
    bits = (
        f"shiftleft(bigint(getbit(floor({axis} * {2**_FINEST_LEVEL - 1}), {bit})), {bit * len(PROFILE_FEATURES) + offset})"
        for offset, axis in enumerate(PROFILE_FEATURES)
        for bit in range(_FINEST_LEVEL)
    )
    return F.expr(" | ".join(bits))


def _compute_search_radii(candidates: DataFrame, k: int) -> DataFrame:
    """Return each distinct profile with a ``radius`` covering its ``k`` nearest candidates and a matching grid ``level``."""
    z_blocks = assign_range_blocks(candidates.withColumn("z", _z_order()), [], ["z"])
    half_width = _Z_ORDER_WINDOW * k
    window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy("z", *PROFILE_FEATURES)
        .rowsBetween(-half_width, half_width)
    )
    nearby = repartition_by_block(z_blocks).withColumn(
        "nearby", F.collect_list(F.struct(*PROFILE_FEATURES)).over(window)
    )
    kth_distance = F.get(F.sort_array(F.transform("nearby", _distance)), k - 1)
    radii = nearby.groupBy(*PROFILE_FEATURES).agg(
        (F.coalesce(F.min(kth_distance), F.lit(_MAX_DISTANCE)) + _EPSILON).alias(
            "radius"
        )
    )
    return radii.withColumn(
        "level", clamp(F.floor(-F.log2("radius")), 0, _FINEST_LEVEL).cast("int")
    )


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate * 2 ** F.col("level"))


def build_grid_cells(candidates: DataFrame) -> DataFrame:
    """Build the non-empty cells of every grid level, with their candidate ``count``, bounding box and ``members``.

    ``members`` is null for dense cells. The finest grid cannot be subdivided, so it has one row per candidate.
    """
    assignments = candidates.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_FINEST_LEVEL)))
    ).withColumns(
        {f"cell_{axis}": _cell_index(F.col(axis)) for axis in PROFILE_FEATURES}
        | {
            "single": F.when(
                F.col("level") == _FINEST_LEVEL, F.col("player_id")
            ).otherwise(0)
        }
    )
    group_keys = [*_CELL_KEYS, "single"]
    bounding_boxes = assignments.groupBy(*group_keys).agg(
        F.count("*").alias("count"),
        F.struct(*(F.min(axis).alias(axis) for axis in PROFILE_FEATURES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in PROFILE_FEATURES)).alias("high"),
    )
    members = top_k_per_group(
        assignments, group_keys, ["player_id"], _MAX_CELL_MEMBERS
    ).groupBy(*group_keys)
    members = members.agg(
        F.collect_list(F.struct("player_id", *PROFILE_FEATURES)).alias("members")
    )
    cells = bounding_boxes.join(members, group_keys).drop("single")
    return cells.withColumn(
        "members", F.when(F.col("count") <= _MAX_CELL_MEMBERS, F.col("members"))
    )


def _find_cells_within_radius(probes: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """Return the probed cells whose bounding box intersects the search radius.

    The radius is capped at the distance to the farthest corner of any box with at least ``k`` candidates.
    """
    gaps = [
        (F.col(f"low.{axis}") - F.col(axis), F.col(axis) - F.col(f"high.{axis}"))
        for axis in PROFILE_FEATURES
    ]
    min_distance = F.sqrt(sum(F.greatest(*gap, F.lit(0.0)) ** 2 for gap in gaps))
    max_distance = F.sqrt(sum(F.least(*gap) ** 2 for gap in gaps))
    radius_bound = F.min(F.when(F.col("count") >= k, max_distance + _EPSILON)).over(
        Window.partitionBy(*PROFILE_FEATURES)
    )
    is_within_radius = min_distance <= F.col("radius")
    # Force a sort-merge join: the planner uses the probes' pre-explode size and could wrongly broadcast them.
    matched = probes.join(cells.hint("merge"), _CELL_KEYS).filter(is_within_radius)
    return matched.withColumn("radius", F.least("radius", radius_bound)).filter(
        is_within_radius
    )


def _find_candidates_within_radius(
    queries: DataFrame, cells: DataFrame, k: int, workspace: Workspace
) -> DataFrame:
    """Pair each query profile with every candidate within its search radius."""
    probes = queries
    radius = F.col("radius")
    results = []
    for axis in PROFILE_FEATURES:
        cell_range = F.sequence(
            _cell_index(F.greatest(F.col(axis) - radius, F.lit(0))),
            _cell_index(F.col(axis) + radius),
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(cell_range))
    members_in_radius = F.filter("members", lambda other: _distance(other) <= radius)
    while not results or not probes.isEmpty():
        matched = _find_cells_within_radius(probes, cells, k).select(
            *PROFILE_FEATURES, radius, *_CELL_KEYS, members_in_radius.alias("members")
        )
        results.append(workspace.save(matched))
        probes = (
            results[-1]
            .filter("members IS NULL")
            .drop("members")
            .withColumn("level", F.col("level") + 1)
        )
        for cell_key in _CELL_KEYS[1:]:
            probes = probes.withColumn(
                cell_key,
                F.explode(F.array(2 * F.col(cell_key), 2 * F.col(cell_key) + 1)),
            )
    pairs = union_all(results).withColumn("other", F.explode("members"))
    return pairs.withColumns(
        {
            "neighbour_id": F.col("other.player_id"),
            "distance": _distance(F.col("other")),
        }
    )


def find_nearest_players(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest other players for each player by Euclidean distance, breaking ties by lowest id."""
    profiles = materialize(profiles)
    k_with_self = k + 1
    sort_keys = ["distance", "neighbour_id"]
    candidates = top_k_per_group(
        profiles, PROFILE_FEATURES, ["player_id"], k_with_self
    ).drop("place")
    with Workspace(profiles.sparkSession) as workspace:
        cells = workspace.save(build_grid_cells(candidates))
        pairs = _find_candidates_within_radius(
            _compute_search_radii(candidates, k_with_self),
            cells,
            k_with_self,
            workspace,
        )
        nearest = materialize(
            top_k_per_group(
                pairs.select(*PROFILE_FEATURES, *sort_keys),
                PROFILE_FEATURES,
                sort_keys,
                k_with_self,
            )
        )
    neighbours = profiles.join(nearest.drop("place"), list(PROFILE_FEATURES)).filter(
        F.col("neighbour_id") != F.col("player_id")
    )
    ranked = top_k_per_group(neighbours, ["player_id"], sort_keys, k)
    return ranked.select("player_id", "place", "neighbour_id", "distance")
