"""Covered ground against a brute-force raster of made-up boxes."""

import random

import numpy as np
import pytest

from emberlake.functions.measures import EARTH_RADIUS_KM
from emberlake.operators.cover import covered_area, pixel_boxes

STEP = 0.0625


def raster_km2(boxes):
    """Count the cells of a fine grid that a box covers; all edges lie on the grid."""
    cells = {(x, y) for west, south, east, north in boxes
             for x in range(round(west / STEP), round(east / STEP)) for y in range(round(south / STEP), round(north / STEP))}
    band = lambda y: np.sin(np.radians((y + 1) * STEP)) - np.sin(np.radians(y * STEP))
    return EARTH_RADIUS_KM ** 2 * np.radians(STEP) * sum(band(y) for _, y in cells)


@pytest.mark.parametrize("tile_pieces", [1, 400])
def test_area_equals_a_raster_across_tiles_and_splits(spark, tile_pieces):
    rng, boxes = random.Random(5), {"a": [], "b": []}
    for group in boxes:
        for _ in range(30):
            west, south = rng.randrange(-20, 20) * STEP, rng.randrange(900, 920) * STEP
            boxes[group].append((west, south, west + rng.randint(1, 9) * STEP, south + rng.randint(1, 9) * STEP))
        boxes[group] += boxes[group][:5]
    rows = spark.createDataFrame([(g, *b) for g, some in boxes.items() for b in some], "k string, west double, south double, east double, north double")
    found = {r.k: r.km2 for r in covered_area(rows, ["k"], tile_pieces).collect()}
    assert found == {g: pytest.approx(raster_km2(some), rel=1e-9) for g, some in boxes.items()}


def test_pixels_over_the_180th_meridian(spark):
    rows = spark.createDataFrame([(1, 0.0, 180.0, 2.0, 1.0), (1, 0.0, -180.0, 2.0, 1.0), (2, 60.0, 179.999, 4.0, 2.0), (2, -60.0, 5.0, 1.0, 1.0)],
                                 "k int, latitude double, longitude double, scan double, track double")
    found = {r.k: r.km2 for r in covered_area(pixel_boxes(rows, ["k"]), ["k"]).collect()}
    assert found == {1: pytest.approx(2, rel=1e-6), 2: pytest.approx(9, rel=1e-6)}
    assert covered_area(pixel_boxes(rows.limit(0), ["k"]), ["k"]).count() == 0
