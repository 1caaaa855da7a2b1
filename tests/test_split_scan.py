"""Line-split scanning of a landing folder equals whole-file parsing of the same files."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from emberlake.plans.transform import transform_files, transform_landing
from emberlake.plans.tables import raw_files
from oracle import _key, _norm


def _land_table(tables_dir, root):
    table = pq.read_table(os.path.join(tables_dir, "raw_files.parquet"), columns=["file_path", "content"])
    for path, content in zip(table.column("file_path").to_pylist(), table.column("content").to_pylist()):
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write(content)


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def test_split_scan_matches_whole_files(spark, sf001, tmp_dir):
    root = f"{tmp_dir}/landing"
    _land_table(sf001, root)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        transform_landing(spark, root, f"{tmp_dir}/lake_split", f"{tmp_dir}/rej_split", record_source=True)
        split_lake = spark.read.parquet(f"{tmp_dir}/lake_split")
        assert split_lake.select(F.input_file_name()).distinct().count() >= 1
        transform_files(raw_files(spark, sf001), f"{tmp_dir}/lake_whole", f"{tmp_dir}/rej_whole", record_source=True)
        whole_lake = spark.read.parquet(f"{tmp_dir}/lake_whole")
        assert _rows(split_lake.select(*whole_lake.columns)) == _rows(whole_lake)
        split_rej = spark.read.parquet(f"{tmp_dir}/rej_split")
        whole_rej = spark.read.parquet(f"{tmp_dir}/rej_whole")
        assert _rows(split_rej.select(*whole_rej.columns)) == _rows(whole_rej)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_repeated_header_line_is_kept_at_any_split(spark, tmp_dir):
    from emberlake.schemas import CANONICAL_HEADER

    # A made-up file whose header line is repeated first and later among its data.
    line = "10.0,20.0,300.0,1.0,1.0,2021-02-03,0930,Terra,MODIS,80,6.1,290.0,5.0,D,0"
    root, name = f"{tmp_dir}/landing", "country=Chad/modis_2021_Chad.csv"
    os.makedirs(f"{root}/country=Chad")
    text = "\n".join([CANONICAL_HEADER, CANONICAL_HEADER, *[line] * 200, CANONICAL_HEADER, line]) + "\n"
    with open(f"{root}/{name}", "w") as file:
        file.write(text)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("2048", "134217728"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            transform_landing(spark, root, f"{tmp_dir}/lake{size}", f"{tmp_dir}/rejects{size}")
            assert spark.read.parquet(f"{tmp_dir}/lake{size}").count() == 201
            assert spark.read.parquet(f"{tmp_dir}/rejects{size}").count() == 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
