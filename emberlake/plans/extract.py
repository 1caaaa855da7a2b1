"""Extract job: fetch each (year, country) archive file and land it under its country folder.

The manifest is the product of the two work lists; its entries are spread over tasks
and each task copies its files straight from the archive to the landing root, so no
file passes through the driver.  A target that already exists is not fetched again,
and a missing archive file is reported as 'missing' without stopping the others.  Any other
failure is reported as 'failed', with its reason; the next run tries again.

Run it as ``python -m emberlake.plans.extract --years <file> --countries <file>
--landing <root> [--base <uri>]``.
"""

from __future__ import annotations

import argparse
import os
import shutil
import sys
import urllib.error
import urllib.request
import uuid
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from emberlake.functions.paths import DEFAULT_ARCHIVE_BASE
from emberlake.session import configure, get_or_create, parallelism
from emberlake.sources.storage import filesystem_for
from emberlake.sources.worklists import manifest, read_list

STATUS_SCHEMA = "year int, country string, url string, landing_path string, status string, bytes bigint, reason string"
LANDED, MISSING, FAILED = "landed", "missing", "failed"
# Files are copied in blocks of so many bytes, whatever their size.
BLOCK_BYTES = 1 << 20


def _open_source(url: str):
    """A stream of the bytes at ``url``; raises FileNotFoundError when there is no such file."""
    if url.startswith(("http://", "https://")):
        try:
            return urllib.request.urlopen(url, timeout=120)
        except urllib.error.HTTPError as err:
            if err.code == 404:
                raise FileNotFoundError(url) from err
            raise
    filesystem, path = filesystem_for(url)
    return filesystem.open_input_stream(path)


def _land(source: str, filesystem, path: str) -> tuple[str, int | None, str | None]:
    """Copy one file to its landing path; returns status, size and the reason of a failure."""
    partial = f"{path}.{uuid.uuid4().hex[:12]}.partial"
    started = False
    try:
        info = filesystem.get_file_info(path)
        if info.type.name == "File":
            return LANDED, info.size, None
        try:
            data = _open_source(source)
        except FileNotFoundError:
            return MISSING, None, None
        with data:
            filesystem.create_dir(os.path.dirname(path), recursive=True)
            with filesystem.open_output_stream(partial) as out:
                started = True
                shutil.copyfileobj(data, out, BLOCK_BYTES)
        filesystem.move(partial, path)
        return LANDED, filesystem.get_file_info(path).size, None
    except Exception as err:  # whatever went wrong with one file, the others are still fetched
        if started:
            filesystem.delete_file(partial)
        return FAILED, None, f"{type(err).__name__}: {err}"


def _fetcher(landing_root: str, mirrors: Mapping[str, str]):
    def fetch(batches):
        filesystem, root = filesystem_for(landing_root)
        for pdf in batches:
            found = []
            for source, target in zip(pdf["url"], pdf["landing_path"]):
                for prefix, replacement in mirrors.items():
                    if source.startswith(prefix):
                        source = replacement + source[len(prefix):]
                found.append(_land(source, filesystem, f"{root.rstrip('/')}/{target}"))
            statuses, sizes, reasons = zip(*found) if found else ((), (), ())
            yield pdf.assign(status=list(statuses), bytes=pd.array(sizes, dtype="Int64"), reason=pd.array(reasons, dtype="string"))
    return fetch


def fetch_manifest(entries: DataFrame, landing_root: str, mirrors: Mapping[str, str] | None = None,
                   tasks: int | None = None) -> DataFrame:
    """Fetch every manifest entry on the executors and return one status row per entry."""
    spark = entries.sparkSession
    n = tasks or parallelism(spark)
    spread = entries.repartition(n, "year", "country")
    return spread.mapInPandas(_fetcher(landing_root, dict(mirrors or {})), STATUS_SCHEMA)


def extract_raw_data(spark: SparkSession, years: DataFrame, countries: DataFrame, landing_root: str,
                     status_path: str, base: str = DEFAULT_ARCHIVE_BASE,
                     mirrors: Mapping[str, str] | None = None) -> DataFrame:
    """Build the manifest, land every file found and return the stored status table.

    The status is written once to ``status_path`` so that reading it again never
    repeats the downloads.
    """
    configure(spark)
    statuses = fetch_manifest(manifest(years, countries, base), landing_root, mirrors)
    statuses.write.mode("overwrite").parquet(status_path)
    return spark.read.parquet(status_path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--years", required=True, help="text file, one year per line")
    parser.add_argument("--countries", required=True, help="text file, one country folder name per line")
    parser.add_argument("--landing", required=True, help="landing root")
    parser.add_argument("--status", required=True, help="where to store the status table")
    parser.add_argument("--base", default=DEFAULT_ARCHIVE_BASE, help="archive base URI")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-extract", args.master)
    out = extract_raw_data(spark, read_list(spark, args.years, "year_entry"),
                           read_list(spark, args.countries, "country_entry"), args.landing, args.status, args.base)
    for row in out.orderBy("year", "country").collect():
        print(row["year"], row["country"], row["status"], row["bytes"], row["reason"] or "")
    return 0


if __name__ == "__main__":
    sys.exit(main())
