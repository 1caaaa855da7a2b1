"""Lake files that each hold one region, so a map query on a small area opens few of them.

Rows of a month are ordered along a Hilbert curve, which visits neighbouring places one after
the other, and cut into files in that order.  The curve fills one map tile before it enters
the next, so a tile is spread over several files only where a file ends inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import lake
from emberlake.schemas import PARTITION_COLUMNS
from emberlake.session import configure

# Rows in one file at most.
FILE_ROWS = 100_000
# The map is divided into 2^5 x 2^5 tiles, and each tile into 2^5 x 2^5 cells for the order inside it.
TILE_LEVELS = 5
CURVE_LEVELS = 10
# Tasks of one rewrite at most; beyond it, each task writes more files.
MOST_TASKS = 20_000


def map_cell(latitude: str, longitude: str, levels: int) -> tuple[Column, Column]:
    """Column and row of a place among 2^levels x 2^levels boxes of the map; null without a valid position.

    A border belongs to the box east or north of it, latitude 90 to the northernmost row and
    longitude 180 to the westernmost column.
    """
    boxes = 1 << levels
    valid = F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)
    across = F.floor((F.col(longitude) + 180) / 360 * boxes) % boxes
    up = F.least(F.floor((F.col(latitude) + 90) / 180 * boxes), F.lit(boxes - 1))
    return F.when(valid, across), F.when(valid, up)


def map_tile(latitude: str, longitude: str) -> Column:
    """The number of a place's map tile, row by row from the south-west."""
    across, up = map_cell(latitude, longitude, TILE_LEVELS)
    return up * (1 << TILE_LEVELS) + across


def curve_position(latitude: str, longitude: str, levels: int = CURVE_LEVELS) -> Column:
    """How far along the Hilbert curve a place lies; null without a valid position.

    Each level adds the quarter that the place lies in, in the order in which the curve visits
    the quarters, and turns the quarter so that the same order holds inside it.
    """
    last = F.lit((1 << levels) - 1).cast("long")

    def enter_quarter(at: Column, bit: Column) -> Column:
        x, y = at["x"], at["y"]
        right, upper = x.bitwiseAND(bit) != 0, y.bitwiseAND(bit) != 0
        quarter = F.when(right, F.when(upper, 2).otherwise(3)).otherwise(F.when(upper, 1).otherwise(0))
        return F.struct(F.when(upper, x).when(right, last - y).otherwise(y).alias("x"),
                        F.when(upper, y).when(right, last - x).otherwise(x).alias("y"),
                        (at["position"] * 4 + quarter).alias("position"))

    across, up = map_cell(latitude, longitude, levels)
    start = F.struct(across.alias("x"), up.alias("y"), F.lit(0).cast("long").alias("position"))
    bits = F.array(*[F.lit(1 << level).cast("long") for level in reversed(range(levels))])
    return F.when(across.isNotNull(), F.aggregate(bits, start, enter_quarter, lambda at: at["position"]))


def write_by_place(rows: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write lake rows to a new folder, month by month along the curve, in files of at most ``file_rows``.

    Each task takes one range of the whole order.  Rows are numbered to break ties, so even a
    single place with most of the rows is shared by many tasks.
    """
    configure(rows.sparkSession)
    tasks = min(MOST_TASKS, max(1, -(-rows.count() // file_rows)))
    order = [*PARTITION_COLUMNS, "_position", "_row"]
    placed = rows.withColumns({"_position": curve_position("latitude", "longitude"), "_row": F.monotonically_increasing_id()})
    placed = placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).drop("_position", "_row")
    options = lake.writer_options({"maxRecordsPerFile": file_rows})
    placed.write.options(**options).partitionBy(*PARTITION_COLUMNS).parquet(path)


def tile_reads(spark: SparkSession, path: str) -> DataFrame:
    """Per month of a lake: row_count, tiles with rows, files, and tile_reads.

    ``tile_reads`` is the number of files that one map query on each tile would open in all.
    Rows without a valid position count as rows but lie in no tile.
    """
    rows = lake.read(spark, path).select(*PARTITION_COLUMNS, map_tile("latitude", "longitude").alias("tile"),
                                         F.col("_metadata.file_path").alias("file"))
    held = rows.groupBy(*PARTITION_COLUMNS, "tile", "file").agg(F.count(F.lit(1)).alias("rows"))
    return held.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("row_count"), F.count_distinct("tile").alias("tiles"),
        F.count_distinct("file").alias("files"), F.count("tile").alias("tile_reads"))
