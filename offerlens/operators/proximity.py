"""Exact single-linkage clustering of geographic points, without comparing all nearby pairs.

Points are bucketed into cubic grid cells small enough that any two points in a cell are within
the radius, so each cell is a single graph node regardless of density. Two nearby cells are
connected if their sample points are within the radius, and the pair is pruned if their bounding
boxes are not. If both tests are inconclusive, dense cells are subdivided and retested until few
enough points remain to compare pairwise. Using 3D coordinates avoids special cases at the poles
and the date line.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.components import connected_components
from offerlens.operators.skew import skew_aware_join
from offerlens.session import checkpoint_reliably

EARTH_RADIUS_METRES = 6_371_000
# Maximum number of pairwise point comparisons between two cells; above this they are subdivided.
MAX_COMPARISONS = 1024

# Distances are in cell widths. The radius just exceeds a cell's diagonal, so a point's search
# range extends at most two cells each way along an axis, overlapping at most two four-cell blocks.
_SCALED_RADIUS = math.sqrt(3) * (1 + 1e-6)
_BLOCK_WIDTH = 4
_SUBDIVISION = 4
# Rounding to this many decimals merges near-identical points, so subdivision terminates.
_DECIMALS = 11
_AXES = ("x", "y", "z")
_EDGE_COLUMNS = ["node", "peer_node"]


def cluster_by_distance(
    locations: DataFrame, key: str, radius_metres: float
) -> DataFrame:
    """Label each `key` with the minimum key in its `cluster`. Requires valid `lat` and `lng`."""
    if radius_metres <= 0:
        raise ValueError("The radius must be positive")
    chord = (
        2 * EARTH_RADIUS_METRES * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES))
    )
    lat = F.radians("lat")
    lng = F.radians("lng")
    scale = EARTH_RADIUS_METRES * _SCALED_RADIUS / chord
    unit_vector = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    points = locations.select(
        F.col(key).alias("member"),
        *(
            F.round(scale * coord, _DECIMALS).alias(axis)
            for axis, coord in zip(_AXES, unit_vector)
        ),
    ).withColumn("cube", _grid_cell(1))

    cells = checkpoint_reliably(
        points.groupBy("cube").agg(F.min("member").alias("node"), _bounding_box())
    )
    components = connected_components(_build_edges(points.drop("member"), cells))
    clusters = cells.join(components, "node", "left").select(
        "cube", F.coalesce("component", "node").alias("cluster")
    )
    members = skew_aware_join(points, checkpoint_reliably(clusters), ["cube"])
    return members.select(F.col("member").alias(key), "cluster")


def _build_edges(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Return edges between the nodes of cells that have a pair of points within the radius."""
    pairs = _prune_and_flag_pairs(_find_candidate_pairs(cells))
    resolution = 1
    edges = []
    while True:
        edges.append(pairs.where("is_linked").select(*_EDGE_COLUMNS))
        pairs = checkpoint_reliably(
            pairs.where(~F.col("is_linked")).join(edges[-1], _EDGE_COLUMNS, "left_anti")
        )
        unresolved_cells = pairs.select(
            F.explode(F.array("cube", "peer_cube")).alias("cube")
        )
        points = skew_aware_join(
            points, unresolved_cells, ["cube"], "left_semi"
        ).distinct()
        if pairs.where("is_crowded").isEmpty():
            break
        resolution *= _SUBDIVISION
        points = checkpoint_reliably(
            points.select(
                *_AXES,
                F.col("cube").alias("parent"),
                _grid_cell(resolution).alias("cube"),
            )
        )
        subcells = points.groupBy("parent", "cube").agg(_bounding_box())
        pairs = pairs.withColumnsRenamed({"cube": "parent", "peer_cube": "peer_parent"})
        pairs = _prune_and_flag_pairs(
            pairs.join(subcells, "parent").join(
                _add_peer_prefix(subcells), "peer_parent"
            )
        )
    point_pairs = pairs.join(points, "cube").join(_add_peer_prefix(points), "peer_cube")
    edges.append(
        point_pairs.where(_is_within_radius("{0} - peer_{0}")).select(*_EDGE_COLUMNS)
    )
    return reduce(DataFrame.union, edges).toDF("node", "peer")


def _format_per_axis(template: str, separator: str = ", ") -> str:
    """Build SQL by repeating `template` with each axis substituted for `{0}`."""
    return separator.join(template.format(axis) for axis in _AXES)


def _grid_cell(resolution: int) -> Column:
    return F.struct(*(F.floor(F.col(axis) * resolution).alias(axis) for axis in _AXES))


def _bounding_box() -> Column:
    """Aggregate points into a struct of their bounding box, count and one sample point."""
    bounds = _format_per_axis("min({0}) as low_{0}, max({0}) as high_{0}")
    return F.expr(
        f"struct({bounds}, count(*) as size, min(struct(x, y, z)) as sample) as box"
    )


def _is_within_radius(axis_distance_sql: str) -> Column:
    return (
        F.expr(_format_per_axis(f"pow({axis_distance_sql}, 2)", " + "))
        <= _SCALED_RADIUS**2
    )


def _add_peer_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({name: f"peer_{name}" for name in df.columns})


def _find_candidate_pairs(cells: DataFrame) -> DataFrame:
    """Find cell pairs that may be within the radius by joining on blocks of at most 64 cells."""

    def block_key(offsets: tuple[int, ...]) -> Column:
        indices = (
            f"floor((cube.{a} + {offset}) / {_BLOCK_WIDTH})"
            for a, offset in zip(_AXES, offsets)
        )
        return F.expr(f"array({', '.join(indices)})")

    nearby_blocks = F.array(
        *map(block_key, itertools.product((-2, 2), repeat=len(_AXES)))
    )
    peer_cells = _add_peer_prefix(cells.withColumn("block", block_key((0, 0, 0))))
    pairs = cells.withColumn("peer_block", F.explode(nearby_blocks)).join(
        peer_cells, "peer_block"
    )
    return pairs.where(F.col("node") < F.col("peer_node"))


def _prune_and_flag_pairs(pairs: DataFrame) -> DataFrame:
    """Prune pairs by bounding box distance, and flag those connected or too dense to compare."""
    gap_sql = (
        "greatest(box.low_{0} - peer_box.high_{0}, peer_box.low_{0} - box.high_{0}, 0)"
    )
    is_linked = _is_within_radius("box.sample.{0} - peer_box.sample.{0}").alias(
        "is_linked"
    )
    is_dense = (F.col("box.size") > MAX_COMPARISONS / F.col("peer_box.size")).alias(
        "is_crowded"
    )
    nearby = pairs.where(_is_within_radius(gap_sql))
    return checkpoint_reliably(
        nearby.select(*_EDGE_COLUMNS, "cube", "peer_cube", is_linked, is_dense)
    )
