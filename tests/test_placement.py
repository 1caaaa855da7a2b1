"""Files by place: every row kept, few files opened by a map query, and readers switched at the end."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from emberlake.operators import lake, placement
from emberlake.plans.lakes import write_lake, write_loads
from emberlake.plans.placement import cluster_lake, cluster_lake_by_place
from emberlake.plans.redeliver import apply_redelivery
from emberlake.plans.tables import read_table


def test_the_curve_visits_every_cell_once_and_only_moves_to_neighbours(spark):
    cells = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    cells = cells.select("x", "y", ((F.col("y") + 0.5) * 22.5 - 90).alias("lat"), ((F.col("x") + 0.5) * 45 - 180).alias("lon"))
    way = sorted((r.at, r.x, r.y) for r in cells.select("x", "y", placement.curve_position("lat", "lon", 3).alias("at")).collect())
    assert [at for at, _, _ in way] == list(range(64))
    assert all(abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 for a, b in zip(way, way[1:]))


def test_borders_belong_to_the_box_north_or_east(spark):
    places = [(90.0, 0.0), (-90.0, -180.0), (0.0, 180.0), (5.625, 11.25), (91.0, 0.0), (None, 0.0), (0.0, math.nan)]
    rows = spark.createDataFrame(places, "lat double, lon double").select(placement.map_tile("lat", "lon").alias("tile")).collect()
    assert [r.tile for r in rows] == [31 * 32 + 16, 0, 16 * 32, 17 * 32 + 17, None, None, None]


def _tile(row):
    if row.latitude is None or row.longitude is None or not (-90 <= row.latitude <= 90 and -180 <= row.longitude <= 180):
        return None
    return min(31, int((row.latitude + 90) // 5.625)), int((row.longitude + 180) // 11.25) % 32


def test_small_files_follow_the_places_and_keep_every_row(spark, data_root, tmp_dir):
    for name in ("sf0.01", "odd"):
        old, new = write_lake(spark, f"{data_root}/{name}"), f"{tmp_dir}/{name}"
        placement.write_by_place(lake.read(spark, old), new, file_rows=50)
        rows = lake.read(spark, new)
        assert Counter(map(str, rows.collect())) == Counter(map(str, lake.read(spark, old).collect()))
        months = defaultdict(list)
        for row in rows.select("*", F.col("_metadata.file_path").alias("file")).collect():
            months[row.year, row.month].append((_tile(row), row.file))
        report = {(r.year, r.month): r for r in placement.tile_reads(spark, new).collect()}
        assert report.keys() == months.keys()
        for month, held in months.items():
            files = Counter(file for _, file in held)
            tiles, reads = {t for t, _ in held if t}, {x for x in held if x[0]}
            assert max(files.values()) <= 50
            assert tuple(report[month])[2:] == (len(held), len(tiles), len(files), len(reads))
            assert len(reads) <= len(tiles) + len(files) - 1


def test_a_map_query_opens_fewer_files(spark, sf001, tmp_dir):
    old, new = f"{tmp_dir}/old", f"{tmp_dir}/new"
    rows = lake.read(spark, write_lake(spark, sf001))
    lake.append(rows.repartition(8), old, {"maxRecordsPerFile": 50}, rebalance=False)
    placement.write_by_place(rows, new, file_rows=50)
    box = F.col("latitude").between(-20, -10) & F.col("longitude").between(-60, -50)
    found = [lake.read(spark, path).where(box).select("*", F.col("_metadata.file_path").alias("file")).collect() for path in (old, new)]
    assert Counter(str(r[:-1]) for r in found[0]) == Counter(str(r[:-1]) for r in found[1])
    assert 0 < len({r.file for r in found[1]}) < len({r.file for r in found[0]}) / 2


def test_readers_follow_the_name_and_earlier_loads_stay_readable(spark, sf0001, tmp_dir):
    old, new = write_loads(spark, sf0001), f"{tmp_dir}/new"
    apply_redelivery(spark, old, read_table(spark, sf0001, "season_detections").where("year(acq_date) = 2021"), f"{tmp_dir}/rejects")
    cluster_lake(spark, old, new, "observations", "placement_test")
    assert spark.table("placement_test.observations").count() == lake.read(spark, old).count()
    for load in (1, 2, 3):
        assert sorted(map(str, lake.read(spark, new, as_of=load).select(*lake.LAKE_COLUMNS).collect())) == \
            sorted(map(str, lake.read(spark, old, as_of=load).select(*lake.LAKE_COLUMNS).collect()))


def test_the_job_reports_every_month(spark, sf0001):
    report = cluster_lake_by_place(spark, sf0001)
    assert report.columns == ["year", "month", "row_count", "tiles", "files", "tile_reads"]
    assert report.where("tile_reads > tiles + files - 1").isEmpty()
