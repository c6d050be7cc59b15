"""Exact density-based clustering (DBSCAN) of weighted points, without enumerating all neighbours.

In a grid whose cell diagonal is just below the radius, all points in a cell are neighbours (Gan and
Tao, SIGMOD 2015). Every point in a dense cell is therefore a core point, and only the few points in
sparse cells need a neighbour count. Clusters are then computed over cells rather than points: two
cells are connected as soon as one pair of their core points is found within the radius.
"""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.operators.components import connected_components, relabel
from tallywing.operators.ordering import top_k_per_group
from tallywing.plans.joins import lookup_join
from tallywing.plans.staging import StagedTable, stage

_CELLS_PER_RADIUS = 1.415
_NEIGHBOUR_OFFSETS = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
# Cell key = column * _CELL_KEY_STRIDE + row, with the origin south-west of all valid coordinates.
_CELL_KEY_STRIDE = 2**30
_BLOCK_SIDES = (2**9, 2**13, 2**17, 2**21, 2**25)
_MAX_WITNESS_POINTS = 64
_SPLIT_BITS = 2


def cluster_by_density(points: DataFrame, radius: float, min_weight: int) -> DataFrame:
    """Add ``is_core, cluster_x, cluster_y`` to distinct points ``x, y`` with an integer ``weight``.

    A cluster is labelled with its minimum core point. A non-core point takes the smallest label
    among the core points within the radius, or null if there are none.
    """
    cell_size = radius / _CELLS_PER_RADIUS
    origin = math.ceil(256 / cell_size)
    if 2 * origin >= _CELL_KEY_STRIDE:
        raise ValueError(f"a radius of {radius} degrees is too small")
    square = _grid_square(cell_size)
    cell_key = (square.east + origin) * _CELL_KEY_STRIDE + square.north + origin
    gridded_points = stage(
        points.select("x", "y", "weight", cell_key.alias("cell"))
    ).frame

    non_core = _find_non_core_points(gridded_points, radius, min_weight)
    core = lookup_join(
        gridded_points, non_core.select("x", "y"), ["x", "y"], "left_anti"
    )
    cells = stage(_summarize_squares(core, cell_size)).frame
    label_tables = list(_iter_merge_labels(core, cells, radius))

    def with_cluster(df: DataFrame) -> DataFrame:
        df = df.withColumn("cluster", F.col("cell"))
        for labels in label_tables:
            df = relabel(df, "cluster", labels)
        return df

    min_points = with_cluster(cells.select("cell", "least"))
    cluster_labels = stage(
        min_points.groupBy("cluster").agg(F.min("least").alias("name"))
    )
    labelled_core = lookup_join(
        with_cluster(core), cluster_labels, ["cluster"]
    ).withColumn("is_core", F.lit(True))
    labelled_non_core = (
        _join_within_radius(labelled_core, non_core, radius)
        .select("probe.*", "name")
        .unionByName(non_core.frame, allowMissingColumns=True)
        .groupBy("x", "y", "weight")
        .agg(F.min("name").alias("name"), F.lit(False).alias("is_core"))
    )
    columns = [
        "x",
        "y",
        "weight",
        "is_core",
        "name.x AS cluster_x",
        "name.y AS cluster_y",
    ]
    return labelled_core.selectExpr(*columns).union(
        labelled_non_core.selectExpr(*columns)
    )


def _grid_square(square_size: float) -> Column:
    return F.expr(
        f"named_struct('east', floor(x / {square_size}D), 'north', floor(y / {square_size}D))"
    )


def _within(dx: str, dy: str, radius: float) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy}) <= {radius**2}D"


def _make_block_key_fn(block_size: int) -> Callable[[Column], Column]:
    return lambda cell: cell.bitwiseOR(
        (block_size - 1) * _CELL_KEY_STRIDE + block_size - 1
    )


def _join_within_radius(
    points: DataFrame, probes: StagedTable, radius: float
) -> DataFrame:
    """Join each point to every ``probe`` within the radius.

    Probes lie in sparse cells, so the fan-out per point is small. A probe's search range extends
    two cells in each direction, which overlaps exactly four 4x4 blocks.
    """
    block_key = _make_block_key_fn(4)
    cell = F.col("cell")
    corners = (
        block_key(cell + (dx * _CELL_KEY_STRIDE + dy))
        for dx in (-2, 2)
        for dy in (-2, 2)
    )
    blocks = F.explode(F.array(*corners)).alias("block")
    exploded = probes.frame.select(F.struct("*").alias("probe"), blocks)
    replicated_probes = probes.repeated(exploded, 4 * probes.row_count)
    pairs = lookup_join(
        points.withColumn("block", block_key(cell)), replicated_probes, ["block"]
    )
    return pairs.where(_within("x - probe.x", "y - probe.y", radius))


def _find_non_core_points(
    points: DataFrame, radius: float, min_weight: int
) -> StagedTable:
    """Return the points whose neighbourhood has a total weight below ``min_weight``."""
    total_weight = F.sum("weight").alias("total")
    is_sparse = F.col("total") < min_weight
    dense_cells = stage(
        points.groupBy("cell").agg(total_weight).where(~is_sparse).drop("total")
    )
    probes = stage(lookup_join(points, dense_cells, ["cell"], "left_anti"))
    neighbour_weights = (
        _join_within_radius(points, probes, radius).groupBy("probe").agg(total_weight)
    )
    return stage(neighbour_weights.where(is_sparse).select("probe.*"))


def _iter_merge_labels(
    core: DataFrame, cells: DataFrame, radius: float
) -> Iterator[StagedTable]:
    """Yield label tables that, applied in order, merge all cells with neighbouring core points.

    Bounding boxes prune pairs of squares, and a sample of witness points confirms a link. A dense
    pair that neither test resolves, and that is not already connected through other links, is
    subdivided and retested until the witnesses include every point in each square.
    """
    block_key_fns = [_make_block_key_fn(block_size) for block_size in _BLOCK_SIDES]
    pairs = _join_adjacent_squares(cells)
    square_size = radius / _CELLS_PER_RADIUS
    is_unresolved = F.expr("NOT (linked OR complete)")
    while True:
        compared = stage(
            _compare_square_pairs(pairs, radius), unsettled=F.count_if(is_unresolved)
        )
        labels = connected_components(
            compared.where(F.col("linked")).select("a", "b"), block_key_fns
        )
        yield labels
        if not compared.figures["unsettled"]:
            return
        unresolved = compared.frame.where(is_unresolved)
        disconnected = stage(
            relabel(relabel(unresolved, "a", labels), "b", labels).where("a != b")
        )
        if not disconnected.row_count:
            return
        squares = disconnected.frame.selectExpr(
            "explode(array(square_a, square_b)) AS square"
        )
        to_refine = disconnected.repeated(squares, 2 * disconnected.row_count)
        core = lookup_join(
            core.withColumn("square", _grid_square(square_size)),
            to_refine,
            ["square"],
            "left_semi",
        )
        square_size /= 2**_SPLIT_BITS
        pairs = _refine_pairs(
            disconnected.frame, stage(_summarize_squares(core, square_size)).frame
        )


def _summarize_squares(core: DataFrame, square_size: float) -> DataFrame:
    """Return each square's bounding box, minimum point and sample of witness points.

    ``complete`` is true if the sample includes every core point in the square.
    """
    points = core.withColumn("square", _grid_square(square_size))
    boxes = points.groupBy("cell", "square").agg(
        F.expr(f"count(*) <= {_MAX_WITNESS_POINTS} AS complete"),
        F.expr("min(struct(x, y)) AS least"),
        *(
            F.expr(f"{bound}({axis}) AS {bound}_{axis}")
            for bound in ("min", "max")
            for axis in "xy"
        ),
    )
    sampled = top_k_per_group(
        points,
        ["square"],
        [F.xxhash64("x", "y"), "x", "y"],
        _MAX_WITNESS_POINTS,
        "rank",
    )
    witnesses = sampled.groupBy("square").agg(
        F.expr("collect_list(struct(x, y)) AS witnesses")
    )
    return boxes.join(witnesses, "square")


def _join_adjacent_squares(squares: DataFrame) -> DataFrame:
    forward_neighbours = ", ".join(
        f"named_struct('east', square.east + {dx}, 'north', square.north + {dy})"
        for dx, dy in _NEIGHBOUR_OFFSETS
        if (dx, dy) > (0, 0)
    )
    left = squares.selectExpr(
        "cell AS a", "struct(*) AS one", f"explode(array({forward_neighbours})) square"
    )
    return left.join(
        squares.selectExpr("cell AS b", "struct(*) AS other", "square"), "square"
    )


def _refine_pairs(unresolved: DataFrame, squares: DataFrame) -> DataFrame:
    parent = ", ".join(
        f"'{axis}', square.{axis} >> {_SPLIT_BITS}" for axis in ("east", "north")
    )
    left = squares.selectExpr("struct(*) AS one", f"named_struct({parent}) AS square_a")
    right = squares.selectExpr(
        "struct(*) AS other", f"named_struct({parent}) AS square_b"
    )
    return unresolved.join(left, "square_a").join(right, "square_b")


def _compare_square_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Filter pairs by bounding box distance and flag those with neighbouring witness points."""
    gaps = (
        f"greatest(one.min_{n} - other.max_{n}, other.min_{n} - one.max_{n}, 0)"
        for n in "xy"
    )
    point_gaps = (
        f"greatest(p.{n} - other.max_{n}, other.min_{n} - p.{n}, 0)" for n in "xy"
    )
    has_neighbour = (
        f"exists(other.witnesses, q -> {_within('p.x - q.x', 'p.y - q.y', radius)})"
    )
    return pairs.where(_within(*gaps, radius)).selectExpr(
        "a",
        "b",
        "one.square AS square_a",
        "other.square AS square_b",
        "one.complete AND other.complete AS complete",
        f"exists(one.witnesses, p -> {_within(*point_gaps, radius)} AND {has_neighbour}) AS linked",
    )
