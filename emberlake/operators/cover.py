"""Area of ground covered by overlapping boxes, each place counted once.

Boxes are cut along the borders of tiles, so tiles can be measured apart and their areas added.
Equal pieces of a tile are one piece.  A tile with many different pieces is cut into four until
each part is wholly covered or holds few, so a place with a large share of all boxes spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.functions.measures import EARTH_RADIUS_KM
from emberlake.operators.bounded import broadcast_if_small
from emberlake.session import checkpointed

# Side of the first tiles, in degrees, and the pieces that one tile may hold when measured.
TILE_DEGREES = 0.25
TILE_PIECES = 400
EDGES = ["west", "south", "east", "north"]


def pixel_boxes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ground under each detection: ``track`` km along its meridian, ``scan`` km along its parallel.

    Returns ``keys`` and the box's edges in degrees.  A box over the 180th meridian becomes two.
    """
    height = F.degrees(F.col("track") / (2 * EARTH_RADIUS_KM))
    width = F.degrees(F.col("scan") / (2 * EARTH_RADIUS_KM * F.cos(F.radians("latitude"))))
    lat, lon = F.col("latitude"), F.col("longitude")
    boxes = rows.select(*keys, (lat - height).alias("south"), (lat + height).alias("north"), (lon - width).alias("west"), (lon + width).alias("east"))
    parts = F.expr("""CASE WHEN west < -180 THEN array(struct(west + 360 AS west, 180D AS east), struct(-180D AS west, east AS east))
                           WHEN east > 180 THEN array(struct(west AS west, 180D AS east), struct(-180D AS west, east - 360 AS east))
                           ELSE array(struct(west AS west, east AS east)) END""")
    return boxes.select(*keys, "south", "north", F.explode(parts).alias("part")).select(*keys, "part.west", "south", "part.east", "north")


def _cut(boxes: DataFrame, keys: Sequence[str], side: float) -> DataFrame:
    """Distinct pieces of boxes within tiles of ``side`` degrees, with the tile's column and row."""
    tiles = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / side), F.greatest(F.floor(F.col(low) / side), F.ceil(F.col(high) / side) - 1)))
    cut = boxes.select(*keys, *EDGES, tiles("west", "east").alias("tile_x")).select("*", tiles("south", "north").alias("tile_y"))
    low, high = (lambda c, t: F.greatest(F.col(c), F.col(t) * side)), (lambda c, t: F.least(F.col(c), (F.col(t) + 1) * side))
    cut = cut.select(*keys, "tile_x", "tile_y", low("west", "tile_x").alias("west"), low("south", "tile_y").alias("south"),
                     high("east", "tile_x").alias("east"), high("north", "tile_y").alias("north"))
    return cut.where("east > west AND north > south").distinct()


def _fills(side: float) -> Column:
    """Whether a piece covers its whole tile."""
    return ((F.col("west") == F.col("tile_x") * side) & (F.col("east") == (F.col("tile_x") + 1) * side)
            & (F.col("south") == F.col("tile_y") * side) & (F.col("north") == (F.col("tile_y") + 1) * side))


def union_km2(boxes: np.ndarray) -> float:
    """Area on the sphere that at least one box covers; rows are west, south, east and north.

    Sweeps a grid of all edges, counting the boxes that begin and end on the way.
    """
    x, column = np.unique(boxes[:, [0, 2]], return_inverse=True)
    y, row = np.unique(boxes[:, [1, 3]], return_inverse=True)
    (west, east), (south, north) = column.reshape(-1, 2).T, row.reshape(-1, 2).T
    open_boxes = np.zeros((len(x), len(y)), np.int32)
    for at, change in (((west, south), 1), ((east, north), 1), ((west, north), -1), ((east, south), -1)):
        np.add.at(open_boxes, at, change)
    covered = open_boxes.cumsum(0).cumsum(1)[:-1, :-1] > 0
    return float(EARTH_RADIUS_KM ** 2 * (np.diff(np.radians(x)) @ covered @ np.diff(np.sin(np.radians(y)))))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *keys, pieces = batch.columns
        values = pieces.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(EDGES))
        ends = np.cumsum(pieces.value_lengths().to_numpy(zero_copy_only=False))
        areas = [union_km2(part) for part in np.split(values, ends[:-1])] if len(ends) else []
        yield pa.RecordBatch.from_arrays([*keys, pa.array(areas, pa.float64())], [*batch.schema.names[:-1], "km2"])


def covered_area(boxes: DataFrame, keys: Sequence[str], tile_pieces: int = TILE_PIECES) -> DataFrame:
    """Area in km2 that at least one box of each group covers, as ``keys`` and ``km2``.

    ``boxes`` has the group's ``keys`` and west, south, east and north in degrees, between -180
    and 180 and between the poles; no key is null.  Boxes without extent add nothing, and a group of them only
    is left out.
    """
    tile, side, settled = [*keys, "tile_x", "tile_y"], TILE_DEGREES, []
    while boxes is not None:
        pieces, boxes = checkpointed(_cut(boxes, keys, side)), None
        crowded = checkpointed(pieces.groupBy(*tile).agg(F.count(F.lit(1)).alias("pieces"), F.max(_fills(side)).alias("full"))
                               .where(F.col("pieces") > tile_pieces).drop("pieces"))
        if not crowded.isEmpty():
            pieces = pieces.join(broadcast_if_small(crowded), tile, "left")
            # Of a wholly covered tile, the piece that covers it is enough.
            boxes = pieces.where(~F.col("full"))
            pieces = pieces.where(F.col("full").isNull() | F.col("full") & _fills(side))
        settled.append(pieces.select(*tile, F.lit(side).alias("side"), F.array(*EDGES).alias("edges")))
        side /= 2
    tiles = reduce(DataFrame.unionByName, settled).groupBy(*tile, "side").agg(F.collect_list("edges").alias("edges")).select(*keys, "edges")
    schema = T.StructType([*tiles.schema.fields[:-1], T.StructField("km2", T.DoubleType())])
    return tiles.mapInArrow(_measure, schema).groupBy(*keys).agg(F.sum("km2").alias("km2"))
