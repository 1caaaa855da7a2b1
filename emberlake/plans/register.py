"""Register a lake folder as a named external table and report its rows per partition.

Run it as ``python -m emberlake.plans.register --lake <path> --table <name>
[--namespace <db>] [--replace]``.  The table persists when the session uses a
persistent catalog (for example a Hive metastore).
"""

from __future__ import annotations

import argparse
import sys

from emberlake.operators import catalog
from emberlake.session import get_or_create


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--lake", required=True, help="lake folder (any Hadoop URI)")
    parser.add_argument("--table", default=catalog.EXTERNAL_TABLE)
    parser.add_argument("--namespace", default=None)
    parser.add_argument("--replace", action="store_true", help="replace an existing table of that name")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = get_or_create("emberlake-register", args.master)
    name = catalog.register_external_table(spark, args.lake, args.table, args.namespace, args.replace)
    for row in spark.table(name).groupBy("year", "month").count().orderBy("year", "month").collect():
        print(name, row["year"], row["month"], row["count"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
