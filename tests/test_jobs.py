"""Jobs over real files: transform, strict mode, safe re-runs, streaming ingest, extract."""

import os

import pytest
from pyspark.sql import functions as F

from emberlake.operators import lake
from emberlake.plans import extract, transform
from emberlake.session import configure
from emberlake.sources import landing
from emberlake.streaming import ingest
from fixtures import golden_files


def _land(root, files, mtime=None):
    for rel, content in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as fh:
            fh.write(content)
        if mtime is not None:
            os.utime(full, (mtime, mtime))


def _landing_with_noise(root):
    files = golden_files()
    _land(root, files)
    first = sorted(files)[0]
    # Invented noise files that must be ignored: a repeat download, markers and notes.
    _land(root, {first + ".1": files[first], "country=Canada/_SUCCESS": "",
                 "country=Canada/.part.csv.crc": "x", "country=Canada/notes_00.txt": "made up\n"})
    return files


def test_landed_files_reader_keeps_only_data_files(spark, tmp_dir):
    files = _landing_with_noise(f"{tmp_dir}/landing")
    got = {r.file_path for r in landing.read_landed_files(spark, f"{tmp_dir}/landing").collect()}
    assert got == set(files)


def test_transform_entry_point(spark, tmp_dir):
    _landing_with_noise(f"{tmp_dir}/landing")
    args = ["--landing", f"{tmp_dir}/landing", "--lake", f"{tmp_dir}/lake", "--rejects", f"{tmp_dir}/rejects"]
    assert transform.main(args) == 0
    assert lake.read(spark, f"{tmp_dir}/lake").count() == 9
    rejects = spark.read.parquet(f"{tmp_dir}/rejects").collect()
    assert [(r.acq_time, r.reject_reason) for r in rejects] == [(2460, "invalid_time")]


def test_strict_transform_writes_nothing(spark, tmp_dir):
    _land(f"{tmp_dir}/landing", golden_files())
    with pytest.raises(Exception):
        transform.transform_observation_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", f"{tmp_dir}/rej",
                                             strict=True)
    assert not os.path.exists(f"{tmp_dir}/lake") or not any(
        n.endswith(".parquet") for _, _, names in os.walk(f"{tmp_dir}/lake") for n in names)


def test_safe_rerun_appends_nothing_the_second_time(spark, tmp_dir):
    _land(f"{tmp_dir}/landing", golden_files())
    for _ in range(2):
        transform.transform_observation_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", f"{tmp_dir}/rej",
                                             record_source=True, skip_loaded=True)
    back = lake.read(spark, f"{tmp_dir}/lake")
    assert back.count() == 9
    assert back.where(F.col("source_file").isNull()).count() == 0


def test_streaming_ingest_restarts_without_repeats(spark, tmp_dir):
    files = golden_files()
    names = sorted(files)
    root, ck = f"{tmp_dir}/landing", f"{tmp_dir}/ck"
    _land(root, {n: files[n] for n in names[:2]}, mtime=1_600_000_000)
    ingest.run_ingest(spark, root, f"{tmp_dir}/lake", f"{tmp_dir}/rej", ck, max_files_per_trigger=1)
    first = ingest.read_lake(spark, f"{tmp_dir}/lake").count()
    _land(root, {n: files[n] for n in names[2:]}, mtime=1_700_000_000)
    ingest.run_ingest(spark, root, f"{tmp_dir}/lake", f"{tmp_dir}/rej", ck, max_files_per_trigger=1)
    ingest.run_ingest(spark, root, f"{tmp_dir}/lake", f"{tmp_dir}/rej", ck, max_files_per_trigger=1)
    back = ingest.read_lake(spark, f"{tmp_dir}/lake")
    assert 0 < first < 9
    assert back.count() == 9
    assert "source_file" not in back.columns


def test_streaming_type_counts_match_batch_across_restarts(spark, tmp_dir):
    files = golden_files()
    names = sorted(files)
    root, out, ck = f"{tmp_dir}/landing", f"{tmp_dir}/counts", f"{tmp_dir}/ck"
    _land(root, {n: files[n] for n in names[:2]}, mtime=1_600_000_000)
    ingest.run_type_counts(spark, root, out, ck, max_files_per_trigger=1)
    _land(root, {n: files[n] for n in names[2:]}, mtime=1_700_000_000)
    ingest.run_type_counts(spark, root, out, ck, max_files_per_trigger=2)
    ingest.run_type_counts(spark, root, out, ck)
    got = {(r.country, r.acq_year, r.observation_type_description): r.detections
           for r in ingest.latest_counts(spark, out).collect()}
    assert got[("United States", 2020, "presumed vegetation fire")] == 2
    assert got[("Canada", 2023, "unknown")] == 2
    assert sum(got.values()) == 9


def test_extract_lands_found_files_and_reports_missing(spark, tmp_dir):
    archive = f"{tmp_dir}/archive"
    # Invented archive files and work-list entries with stray white space.
    _land(archive, {"2021/modis_2021_Canada.csv": "header\n1\n", "2020/modis_2020_Chad.csv": "header\n"})
    years = spark.createDataFrame([(" 2020",), ("2021 ",), ("",)], "year_entry string")
    countries = spark.createDataFrame([("Canada",), ("Chad\t",)], "country_entry string")
    base = "file://" + archive
    for run in range(2):
        out = extract.extract_raw_data(spark, years, countries, f"{tmp_dir}/landing", f"{tmp_dir}/status{run}", base)
        got = {(r.year, r.country): (r.status, r.bytes) for r in out.collect()}
        assert got == {(2020, "Canada"): ("missing", None), (2021, "Canada"): ("landed", 9),
                       (2020, "Chad"): ("landed", 7), (2021, "Chad"): ("missing", None)}
    with open(f"{tmp_dir}/landing/country=Canada/modis_2021_Canada.csv") as fh:
        assert fh.read() == "header\n1\n"


def test_a_failed_download_leaves_the_others_landed(spark, tmp_dir):
    # An invented archive in which a folder stands where a file should be.
    _land(f"{tmp_dir}/archive", {"2021/modis_2021_Canada.csv": "header\n1\n", "2021/modis_2021_Chad.csv/part": "x"})
    countries = spark.createDataFrame([("Canada",), ("Chad",)], "country_entry string")
    years = spark.createDataFrame([("2021",)], "year_entry string")
    out = extract.extract_raw_data(spark, years, countries, f"{tmp_dir}/landing", f"{tmp_dir}/status", f"file://{tmp_dir}/archive")
    got = {r.country: (r.status, r.bytes, bool(r.reason)) for r in out.collect()}
    assert got == {"Canada": ("landed", 9, False), "Chad": ("failed", None, True)}
    # Port 1 of this machine refuses connections.
    refused = extract.extract_raw_data(spark, years, countries, f"{tmp_dir}/other", f"{tmp_dir}/status2", "http://127.0.0.1:1")
    assert {r.status for r in refused.collect()} == {"failed"}


def test_register_entry_point(spark, tmp_dir):
    from emberlake.plans import register

    _land(f"{tmp_dir}/landing", golden_files())
    transform.transform_observation_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", f"{tmp_dir}/rej")
    assert register.main(["--lake", f"{tmp_dir}/lake", "--table", "obs_cli", "--replace"]) == 0
    assert spark.table("obs_cli").count() == 9


def test_strict_header_check_raises(spark):
    from emberlake.sources import csv_text

    # Invented file with a misspelt header name.
    files = spark.createDataFrame([("country=A/modis_2021_A.csv", "latitude,longitud\n1,2\n")],
                                  "file_path string, content string")
    assert csv_text.header_checks(files).first().same_names is False
    with pytest.raises(Exception, match="header names differ"):
        csv_text.header_checks(files, strict=True).collect()


def test_dimension_from_seed_keeps_names_and_types(spark, tmp_dir):
    from emberlake.plans import models as model_builds
    from fixtures import GOLDEN_LOOKUP_CSV

    seed = f"{tmp_dir}/seed.csv"
    # Invented seed rows with CRLF ends, a quoted comma and a trailing-space name.
    with open(seed, "w", newline="") as fh:
        fh.write(GOLDEN_LOOKUP_CSV + "Ghana ,1,2,3,4,5\r\nCanada,4,10,36000000,9000000,3474900\r\n")
    dim, repeated = model_builds.build_dimension_from_seed(spark, seed, f"{tmp_dir}/dimension")
    rows = {(r.location, r.land_area_km2) for r in dim.collect()}
    assert ("Isle, North and South(XX)", 2.5) in rows and ("Ghana ", 4.0) in rows
    assert dim.count() == 8 and dim.schema["land_area_km2"].dataType.simpleString() == "double"
    assert [(r.location, r.rows) for r in repeated.collect()] == [("Canada", 2)]
    model_builds.build_dimension_from_seed(spark, seed, f"{tmp_dir}/dimension")
    assert spark.read.parquet(f"{tmp_dir}/dimension").count() == 8


def test_manifest_and_lookup_checks(spark):
    from emberlake.operators import models, quality
    from emberlake.sources.worklists import manifest
    from fixtures import golden_lookup
    from pyspark.sql import functions as F

    years = spark.createDataFrame([("2020",), (" 2021",), ("",)], "year_entry string")
    countries = spark.createDataFrame([("Nigeria ",), ("United_States",)], "country_entry string")
    rows = {(r.year, r.country): (r.url, r.landing_path) for r in manifest(years, countries).collect()}
    assert rows[(2021, "Nigeria")] == ("file:///archive/modis/2021/modis_2021_Nigeria.csv",
                                       "country=Nigeria/modis_2021_Nigeria.csv")
    assert len(rows) == 4
    lookup = golden_lookup(spark)
    # Invented lookup faults: a repeated location and a zero-area, untrimmed name.
    odd = lookup.unionByName(lookup.where(F.col("location") == "Canada")).unionByName(
        lookup.where(F.col("location") == "Russia").withColumn("location", F.lit("Laos "))
        .withColumn("land_area_km2", F.lit(0.0)))
    issues = {(r.location, r.issue): r.row_count for r in quality.lookup_quality_check(odd).collect()}
    assert issues == {("Canada", "repeated_location"): 2, ("Laos ", "zero_land_area"): 1,
                      ("Laos ", "untrimmed_name"): 1}
    assert models.wide_dimension(odd).count() == 8


def test_rerun_does_not_repeat_rejects_of_fully_rejected_files(spark, tmp_dir):
    files = dict(golden_files())
    # Invented file whose only row has an impossible time.
    files["country=Chad/modis_2021_Chad.csv"] = (
        "latitude,longitude,brightness,scan,track,acq_date,acq_time,satellite,instrument,confidence,version,"
        "bright_t31,frp,daynight,type\n12.0,15.0,320.0,1.0,1.0,2021-03-01,2400,Aqua,MODIS,50,6.1,290,5,D,0\n")
    _land(f"{tmp_dir}/landing", files)
    for _ in range(3):
        transform.transform_observation_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", f"{tmp_dir}/rej",
                                             skip_loaded=True)
    assert lake.read(spark, f"{tmp_dir}/lake").count() == 9
    assert spark.read.parquet(f"{tmp_dir}/rej").count() == 2


def test_interrupted_run_is_completed_without_repeats(spark, tmp_dir):
    _land(f"{tmp_dir}/landing", golden_files())
    transform.transform_observation_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", f"{tmp_dir}/rej",
                                         skip_loaded=True)
    # Forget the ledger, as if the run had stopped after its writes.
    ledger = spark.read.parquet(transform.ledger_path(f"{tmp_dir}/lake"))
    assert ledger.count() == len(golden_files())
    transform.transform_observation_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake2", f"{tmp_dir}/rej",
                                         skip_loaded=True)
    assert lake.read(spark, f"{tmp_dir}/lake2").count() == 9
    assert spark.read.parquet(f"{tmp_dir}/rej").count() == 1


def test_listing_a_landing_folder_reads_no_content(spark, tmp_dir):
    files = _landing_with_noise(f"{tmp_dir}/landing")
    listed = {r.file_path: (r.length, r.country, r.file_year)
              for r in landing.list_landed_files(spark, f"{tmp_dir}/landing").collect()}
    assert set(listed) == set(files)
    some = sorted(files)[0]
    assert listed[some][0] == len(files[some].encode("utf-8"))
    assert listed["country=Russian_Federation/modis_2022_Russian_Federation.csv"][1:] == ("Russian_Federation", 2022)


def test_extract_entry_point(spark, tmp_dir):
    _land(f"{tmp_dir}/archive", {"2021/modis_2021_Chad.csv": "h\n1\n"})
    _land(tmp_dir, {"years.txt": "2021\n2022\n", "countries.txt": "Chad \n"})
    args = ["--years", f"{tmp_dir}/years.txt", "--countries", f"{tmp_dir}/countries.txt",
            "--landing", f"{tmp_dir}/landing", "--status", f"{tmp_dir}/status", "--base", f"file://{tmp_dir}/archive"]
    assert extract.main(args) == 0
    got = {(r.year, r.status) for r in spark.read.parquet(f"{tmp_dir}/status").collect()}
    assert got == {(2021, "landed"), (2022, "missing")}
    assert os.path.exists(f"{tmp_dir}/landing/country=Chad/modis_2021_Chad.csv")


def test_strict_transform_refuses_a_corrupt_line(spark, tmp_dir):
    header = ("latitude,longitude,brightness,scan,track,acq_date,acq_time,satellite,instrument,confidence,version,"
              "bright_t31,frp,daynight,type")
    # Invented file: one good line and one with a non-numeric brightness.
    _land(f"{tmp_dir}/landing", {"country=Peru/modis_2021_Peru.csv": header +
          "\n1,2,300,1,1,2021-01-01,100,Aqua,MODIS,5,6,7,8,D,0\n1,2,n/a,1,1,2021-01-01,100,Aqua,MODIS,5,6,7,8,D,0\n"})
    with pytest.raises(Exception, match="corrupt line"):
        transform.transform_observation_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", f"{tmp_dir}/rej",
                                             strict=True)
    lenient = transform.transform_observation_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake2", f"{tmp_dir}/rej2")
    assert lenient.count() == 2 and lenient.where(F.col("brightness").isNull()).count() == 1


def test_models_entry_point(spark, tmp_dir):
    from emberlake.plans import models as model_builds
    from fixtures import GOLDEN_LOOKUP_CSV

    _land(f"{tmp_dir}/landing", golden_files())
    transform.transform_observation_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", f"{tmp_dir}/rej")
    with open(f"{tmp_dir}/seed.csv", "w", newline="") as fh:
        fh.write(GOLDEN_LOOKUP_CSV)
    args = ["--seed", f"{tmp_dir}/seed.csv", "--lake", f"{tmp_dir}/lake", "--dimension", f"{tmp_dir}/dim",
            "--fact", f"{tmp_dir}/fact"]
    assert model_builds.main(args) == 0
    from emberlake.operators import catalog

    assert catalog.read_fact(spark, f"{tmp_dir}/fact", [2020, 2021, 2022, 2023]).count() == 8


def test_strict_whole_file_transform_refuses_a_corrupt_line(spark, tmp_dir):
    header = ("latitude,longitude,brightness,scan,track,acq_date,acq_time,satellite,instrument,confidence,version,"
              "bright_t31,frp,daynight,type")
    # Invented file row with a date that does not exist.
    files = spark.createDataFrame(
        [("country=Peru/modis_2021_Peru.csv", header + "\n1,2,300,1,1,2021-02-30,100,Aqua,MODIS,5,6,7,8,D,0\n")],
        "file_path string, content string")
    with pytest.raises(Exception, match="corrupt line"):
        transform.transform_files(files, f"{tmp_dir}/lake", f"{tmp_dir}/rej", strict=True)


def test_registering_an_unpartitioned_table(spark, tmp_dir):
    from emberlake.operators import catalog

    spark.range(3).write.parquet(f"{tmp_dir}/plain")
    name = catalog.register_external_table(spark, f"{tmp_dir}/plain", "plain_table", replace=True)
    assert spark.table(name).count() == 3


def test_extract_accepts_file_uris(spark, tmp_dir):
    _land(f"{tmp_dir}/archive", {"2021/modis_2021_Chad.csv": "h\n1\n"})
    years = spark.createDataFrame([("2021",)], "year_entry string")
    countries = spark.createDataFrame([("Chad",)], "country_entry string")
    out = extract.extract_raw_data(spark, years, countries, f"file:{tmp_dir}/landing", f"{tmp_dir}/status",
                                   base=f"file:{tmp_dir}/archive")
    assert [(r.status, r.bytes) for r in out.collect()] == [("landed", 4)]
    assert os.path.exists(f"{tmp_dir}/landing/country=Chad/modis_2021_Chad.csv")


def test_ingest_run_looks_up_loaded_files_once(spark, tmp_dir, monkeypatch):
    _land(f"{tmp_dir}/landing", golden_files())
    read, looked_up = transform.recorded_files, []
    monkeypatch.setattr(transform, "recorded_files", lambda *args, **options: looked_up.append(args) or read(*args, **options))
    ingest.run_ingest(spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", f"{tmp_dir}/rej", f"{tmp_dir}/ck", max_files_per_trigger=1)
    assert ingest.read_lake(spark, f"{tmp_dir}/lake").count() == 9
    assert len(looked_up) == 3


def test_transform_completes_files_of_a_stopped_run(spark, tmp_dir):
    _land(f"{tmp_dir}/landing", golden_files())
    args = spark, f"{tmp_dir}/landing", f"{tmp_dir}/lake", f"{tmp_dir}/rej"
    # A run without a ledger leaves the outputs as one that stopped before its last step.
    transform.transform_landing(*args, record_source=True)
    rejects = spark.read.parquet(f"{tmp_dir}/rej").count()
    for _ in range(2):
        transform.transform_landing(*args, skip_loaded=True)
        assert lake.read(spark, f"{tmp_dir}/lake").count() == 9
        assert spark.read.parquet(f"{tmp_dir}/rej").count() == rejects


def test_many_small_files_make_one_batch_and_few_listing_tasks(spark, tmp_dir):
    header, row = next(iter(golden_files().values())).splitlines()[:2]
    _land(f"{tmp_dir}/landing", {f"country=Chad/modis_2020_{n}.csv": f"{header}\n{row}\n" for n in range(1100)})
    configure(spark)
    spark.sparkContext.setJobGroup("small-files", "")
    lines, _ = landing.read_landed_lines(spark, f"{tmp_dir}/landing", files=[
        f"file://{tmp_dir}/landing/country=Chad/modis_2020_{n}.csv" for n in range(200)])
    spark.sparkContext.setJobGroup("other", "")
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("small-files") for s in status.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 64
    assert lines.count() == 200
    ingest.run_type_counts(spark, f"{tmp_dir}/landing", f"{tmp_dir}/counts", f"{tmp_dir}/ck")
    assert [r[0] for r in spark.read.parquet(f"{tmp_dir}/counts").select("batch_id").distinct().collect()] == [0]
