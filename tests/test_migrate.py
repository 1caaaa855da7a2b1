"""Comparing the lake with its copy in another format."""

from pyspark.sql import functions as F

from emberlake.operators import lake
from emberlake.plans import migrate
from emberlake.plans.lakes import write_lake


def test_only_months_that_differ_are_compared_row_by_row(spark, sf0001, monkeypatch):
    source = lake.read(spark, write_lake(spark, sf0001))
    compare, compared = migrate.compare_rows, []
    monkeypatch.setattr(migrate, "compare_rows", lambda a, b: compared.append(a) or compare(a, b))
    assert migrate.reconcile(source, source).where("missing_rows + extra_rows > 0 OR source_rows != copied_rows").isEmpty()
    assert not compared

    # Invented faults: a month with changed values, one with every row twice and one that is missing.
    month = F.col("year") * 100 + F.col("month")
    copy = source.where(month != 202103).withColumn("frp", F.when(month == 202101, F.lit(-1.0)).otherwise(F.col("frp")))
    copy = copy.unionByName(copy.where(month == 202102))
    got = {(r.year, r.month): tuple(r)[2:] for r in migrate.reconcile(source, copy).collect()}
    rows = {(r.year, r.month): r["count"] for r in source.groupBy("year", "month").count().collect()}
    n = [rows[2021, m] for m in (1, 2, 3)]
    assert got.pop((2021, 1)) == (n[0], n[0], n[0], n[0])
    assert got.pop((2021, 2)) == (n[1], 2 * n[1], 0, n[1])
    assert got.pop((2021, 3)) == (n[2], 0, n[2], 0)
    assert got == {m: (rows[m], rows[m], 0, 0) for m in got} and len(got) == len(rows) - 3
    assert {(r.year, r.month) for r in compared[0].select("year", "month").distinct().collect()} == {(2021, 1), (2021, 2), (2021, 3)}
