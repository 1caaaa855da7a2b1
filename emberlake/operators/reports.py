"""Dashboard metrics over fact rows: frequency, composition, footprint, intensity, trends.

Every report first aggregates by its group key (partial aggregation on the map side,
so a country holding a third of all rows shuffles one row per task), and only then
applies windows, which therefore run over a few rows per country, year and label.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.labels import ALL_LABELS, VEGETATION_FIRE
from emberlake.session import checkpointed

LABEL = "observation_type_description"
PROFILE_KEYS = ["country", "acq_year", LABEL]

# Column names of the per-label counts in type_trend, in label order.
LABEL_COLUMNS = {label: label.replace(" ", "_") for label in ALL_LABELS}


def _share(part: Column, whole: Column) -> Column:
    return (part / whole).cast("double")


def _growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous; NULL when either is NULL or previous is 0."""
    return F.when(previous != 0, (current - previous) / previous)


def profile_counts(fact: DataFrame, keys: Sequence[str] = tuple(PROFILE_KEYS)) -> DataFrame:
    """Detections, total footprint, mean and peak brightness and land area per group."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum("area_km2").alias("total_area_km2"),
        F.avg("brightness_kelvin").alias("avg_kelvin"),
        F.max("brightness_kelvin").alias("max_kelvin"),
        F.max("land_area_km2").alias("land_area_km2"),
    )


def yearly_profile(fact: DataFrame) -> DataFrame:
    """Per country, year and label: detections, share of the country-year, footprint, brightness."""
    counts = profile_counts(fact)
    per_year = Window.partitionBy("country", "acq_year")
    return counts.select(
        *PROFILE_KEYS,
        "detections",
        "total_area_km2",
        "avg_kelvin",
        "max_kelvin",
        _share(F.col("detections"), F.sum("detections").over(per_year)).alias("share"),
    )


def type_trend(fact: DataFrame) -> DataFrame:
    """Per country and year, one count column per label (0 when absent)."""
    counts = [F.count_if(F.col(LABEL) == label).alias(name) for label, name in LABEL_COLUMNS.items()]
    return fact.groupBy("country", "acq_year").agg(*counts)


def _dominant(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: the label with the most detections, the first label on a tie."""
    best = F.min(F.struct((-F.col("detections")).alias("neg"), F.col(LABEL).alias("label")))
    return counts.groupBy(*keys).agg(best.alias("_best")).select(
        *keys,
        F.col("_best.label").alias(LABEL),
        (-F.col("_best.neg")).cast("bigint").alias("detections"),
    )


def dominant_type(fact: DataFrame) -> DataFrame:
    """The most frequent label of each country in each year, with its count."""
    counts = fact.groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("detections"))
    return _dominant(counts, ["country", "acq_year"])


def land_normalised_rates(fact: DataFrame) -> DataFrame:
    """Detections per 1,000 km2 of land and footprint over land area, per profile group."""
    counts = profile_counts(fact)
    land = F.col("land_area_km2")
    return counts.select(
        *PROFILE_KEYS,
        "detections",
        "land_area_km2",
        F.when(land != 0, F.col("detections") * 1000 / land).alias("detections_per_1000_km2"),
        F.when(land != 0, F.col("total_area_km2") / land).alias("area_ratio"),
    )


def _previous_year(metric: str, keys: Sequence[str]) -> Column:
    """The metric of the same group in acq_year - 1 exactly; gap years are not bridged."""
    w = Window.partitionBy(*keys).orderBy("acq_year").rangeBetween(-1, -1)
    return F.max(metric).over(w)


def yearly_growth(fact: DataFrame) -> DataFrame:
    """Year-over-year change of detections, footprint and mean brightness per country and label."""
    counts = profile_counts(fact)
    keys = ["country", LABEL]
    prev_det = _previous_year("detections", keys)
    prev_area = _previous_year("total_area_km2", keys)
    prev_kelvin = _previous_year("avg_kelvin", keys)
    return counts.select(
        "country",
        LABEL,
        "acq_year",
        "detections",
        prev_det.alias("previous_detections"),
        _growth(F.col("detections"), prev_det).cast("double").alias("detections_growth"),
        _growth(F.col("total_area_km2"), prev_area).alias("area_growth"),
        _growth(F.col("avg_kelvin"), prev_kelvin).alias("kelvin_growth"),
    )


def trend_slopes(fact: DataFrame, first_year: int, last_year: int, label: str = VEGETATION_FIRE) -> DataFrame:
    """Least-squares slope of yearly counts against year, absent years counting 0.

    With integer weights w = 2 x year - (first + last), absent years add nothing to
    the numerator, so no zero-filling is needed: slope = 2 sum(w c) / sum(w^2).  The
    numerator and denominator are exact integers, so equal slopes are exactly equal.
    """
    years = range(first_year, last_year + 1)
    denominator = sum((2 * y - first_year - last_year) ** 2 for y in years)
    weight = F.col("acq_year") * 2 - (first_year + last_year)
    rows = fact.where((F.col(LABEL) == label) & F.col("acq_year").between(first_year, last_year))
    return rows.groupBy("country").agg(F.sum(weight).alias("_num")).select(
        "country", (F.col("_num") * 2 / F.lit(float(denominator))).alias("slope")
    )


def ranked_slopes(slopes: DataFrame, k: int, descending: bool) -> DataFrame:
    """The k greatest (or least) slopes, ties by country ascending, ranked 1..k."""
    order = [F.col("slope").desc() if descending else F.col("slope").asc(), F.col("country").asc()]
    top = slopes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "country", "slope")


def country_scorecard(fact: DataFrame) -> DataFrame:
    """One row per country and year combining the headline metrics."""
    by_label = fact.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum("area_km2").alias("area_sum"),
        F.sum("brightness_kelvin").alias("kelvin_sum"),
        F.count("brightness_kelvin").alias("kelvin_n"),
        F.max("land_area_km2").alias("land_area_km2"),
    )
    dominant = F.min(F.struct((-F.col("detections")).alias("neg"), F.col(LABEL).alias("label")))
    yearly = by_label.groupBy("country", "acq_year").agg(
        F.sum("detections").alias("detections"),
        F.sum(F.when(F.col(LABEL) == VEGETATION_FIRE, F.col("detections")).otherwise(0)).alias("vegetation_fires"),
        F.sum("area_sum").alias("total_area_km2"),
        (F.sum("kelvin_sum") / F.sum("kelvin_n")).alias("avg_kelvin"),
        dominant.alias("_best"),
        F.max("land_area_km2").alias("land_area_km2"),
    )
    previous = _previous_year("detections", ["country"])
    land = F.col("land_area_km2")
    return yearly.select(
        "country",
        "acq_year",
        F.col("detections").cast("bigint").alias("detections"),
        F.col("vegetation_fires").cast("bigint").alias("vegetation_fires"),
        _share(F.col("vegetation_fires"), F.col("detections")).alias("vegetation_share"),
        "total_area_km2",
        "avg_kelvin",
        F.col("_best.label").alias("dominant_type"),
        F.when(land != 0, F.col("detections") * 1000 / land).alias("detections_per_1000_km2"),
        _growth(F.col("detections"), previous).cast("double").alias("detections_growth"),
    )


def type_composition(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each label's detections and its share within each group of ``keys``."""
    counts = fact.groupBy(*keys, LABEL).agg(F.count(F.lit(1)).alias("detections"))
    whole = F.sum("detections").over(Window.partitionBy(*keys))
    return counts.select(*keys, LABEL, "detections", _share(F.col("detections"), whole).alias("share"))


def top_countries_per_type(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k countries with most detections per year and label, ties by country ascending."""
    counts = fact.groupBy("acq_year", LABEL, "country").agg(F.count(F.lit(1)).alias("detections"))
    w = Window.partitionBy("acq_year", LABEL).orderBy(F.col("detections").desc(), F.col("country").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("acq_year", LABEL, "rank", "country", "detections")
    )


def hottest_detections(fact: DataFrame, k: int = 3) -> DataFrame:
    """Rows ranked in the top k by brightness per country and year; tied rows share a rank.

    The rank filter lets Spark cut each group to its top k inside every map task before
    the shuffle, so a hot country moves only k candidate rows per task.
    """
    rows = fact.where(F.col("brightness_kelvin").isNotNull())
    w = Window.partitionBy("country", "acq_year").orderBy(F.col("brightness_kelvin").desc())
    return (
        rows.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("country", "acq_year", "rank", "acq_timestamp", LABEL, "brightness_kelvin", "area_km2")
    )


def monthly_type_counts(fact: DataFrame) -> DataFrame:
    """Detections per country, year, UTC month and label."""
    return fact.groupBy("country", "acq_year", F.month("acq_timestamp").alias("acq_month"), LABEL).agg(
        F.count(F.lit(1)).alias("detections")
    )


def fire_season_peak(fact: DataFrame, label: str = VEGETATION_FIRE) -> DataFrame:
    """Per country and year: the month with most detections of ``label`` (earliest on a tie)."""
    monthly = (
        fact.where(F.col(LABEL) == label)
        .groupBy("country", "acq_year", F.month("acq_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("month").alias("month")))
    return monthly.groupBy("country", "acq_year").agg(best.alias("_best"), F.sum("n").alias("year_detections")).select(
        "country",
        "acq_year",
        F.col("_best.month").cast("int").alias("peak_month"),
        (-F.col("_best.neg")).cast("bigint").alias("peak_detections"),
        F.col("year_detections").cast("bigint").alias("year_detections"),
        (-F.col("_best.neg") / F.col("year_detections")).cast("double").alias("peak_share"),
    )


def hotspot_cells(rows: DataFrame, approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """Distinct 0.1-degree cells and detections per country, year and label.

    The exact count first aggregates (group, cell) pairs, which spreads a hot group's
    cells over many tasks, then counts those pairs per group.  The approximate one
    merges fixed-size HLL sketches (2^lg_k buckets, about 0.8% standard error at 14),
    which count small sets exactly, so no group is ever moved whole.
    """
    lat_cell = F.floor(F.col("latitude") * 10.0).alias("lat_cell")
    lon_cell = F.floor(F.col("longitude") * 10.0).alias("lon_cell")
    if approximate:
        sketch = F.hll_sketch_agg(F.xxhash64(lat_cell, lon_cell), lg_k)
        return rows.groupBy(*PROFILE_KEYS).agg(
            F.hll_sketch_estimate(sketch).cast("double").alias("approx_cells"),
            F.count(F.lit(1)).alias("detections"),
        )
    per_cell = rows.groupBy(*PROFILE_KEYS, lat_cell, lon_cell).agg(F.count(F.lit(1)).alias("n"))
    return per_cell.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("n").cast("bigint").alias("detections"),
    )


def _quantile_picks(quantiles: Sequence[float]) -> list[Column]:
    picks = []
    for q in quantiles:
        # Smallest value whose running count reaches q x n, compared in exact integers.
        frac = Fraction(q).limit_denominator(1_000_000)
        reached = F.col("cum") * frac.denominator >= F.col("n") * frac.numerator
        picks.append(F.min(F.when(reached, F.col("brightness_kelvin"))).alias(f"p{int(round(q * 100))}_kelvin"))
    return picks


def _running_counts(per_value: DataFrame, keys: Sequence[str], buckets: int, accuracy: int) -> DataFrame:
    value = F.col("brightness_kelvin")
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = per_value.groupBy(*keys).agg(F.percentile_approx(value, cuts, accuracy).alias("_bounds"),
                                          F.sum("c").alias("n"))
    bucketed = per_value.join(bounds, keys).select(
        *keys, "brightness_kelvin", "c", "n", F.size(F.filter(F.coalesce("_bounds", F.array().cast("array<double>")), lambda b: b < value)).alias("bucket"),
    )
    totals = bucketed.groupBy(*keys, "bucket").agg(F.sum("c").alias("bucket_rows"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "bucket", F.coalesce(F.sum("bucket_rows").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*keys, "bucket").orderBy("brightness_kelvin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return bucketed.join(offsets, [*keys, "bucket"]).select(
        *keys, "brightness_kelvin", "n", (F.col("before") + F.sum("c").over(within)).alias("cum"),
    )


def intensity_quantiles(fact: DataFrame, quantiles: Sequence[float] = (0.5, 0.9), buckets: int = 32,
                        accuracy: int = 1_000) -> DataFrame:
    """Exact order statistics of brightness per profile group.

    The q-quantile is the smallest value v with at least q x n values <= v.  Rows are
    counted per (group, value) in one scan, and that table is checkpointed because
    later steps read it more than once.  Each group's distinct values are cut into
    ``buckets`` ranges at approximate quantiles of those values (a mergeable sketch), and
    running counts run inside one range at a time, offset by the exact counts of the
    ranges before it, so no task holds a whole group.
    """
    keys = PROFILE_KEYS
    rows = fact.where(F.col("brightness_kelvin").isNotNull())
    per_value = checkpointed(rows.groupBy(*keys, "brightness_kelvin").agg(F.count(F.lit(1)).alias("c")))
    ranked = _running_counts(per_value, keys, buckets, accuracy)
    return ranked.groupBy(*keys).agg(F.max("n").cast("bigint").alias("n"), *_quantile_picks(quantiles))


def approx_intensity_quantiles(fact: DataFrame, quantiles: Sequence[float] = (0.5, 0.9),
                               accuracy: int = 1_000) -> DataFrame:
    """Approximate brightness quantiles via mergeable sketches.

    The rank error is at most n / accuracy: 0.1% of the group at the default, ten
    times inside a 1% target, and under one rank for groups below ``accuracy`` rows.
    """
    rows = fact.where(F.col("brightness_kelvin").isNotNull())
    approx = F.percentile_approx("brightness_kelvin", list(quantiles), accuracy)
    out = rows.groupBy(*PROFILE_KEYS).agg(F.count(F.lit(1)).alias("n"), approx.alias("_q"))
    picks = [F.col("_q")[i].alias(f"p{int(round(q * 100))}_kelvin") for i, q in enumerate(quantiles)]
    return out.select(*PROFILE_KEYS, "n", *picks)


def frp_profile(rows: DataFrame) -> DataFrame:
    """Fire radiative power per country, year and label over rows with a known FRP (MW)."""
    with_frp = rows.where(F.col("frp").isNotNull())
    return with_frp.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum("frp").alias("total_frp_mw"),
        F.avg("frp").alias("avg_frp_mw"),
        F.max("frp").alias("max_frp_mw"),
    )


def day_night_split(rows: DataFrame) -> DataFrame:
    """Day and night detections per country and year, the night share and mean brightness of each."""
    day, night = F.col("daynight") == "D", F.col("daynight") == "N"
    counts = rows.groupBy("country", "acq_year").agg(
        F.count_if(day).alias("day_detections"),
        F.count_if(night).alias("night_detections"),
        F.avg(F.when(day, F.col("brightness"))).alias("avg_kelvin_day"),
        F.avg(F.when(night, F.col("brightness"))).alias("avg_kelvin_night"),
    )
    both = F.col("day_detections") + F.col("night_detections")
    return counts.select(
        "country", "acq_year", "day_detections", "night_detections",
        F.when(both > 0, F.col("night_detections") / both).alias("night_share"),
        "avg_kelvin_day", "avg_kelvin_night",
    )


def satellite_mix(rows: DataFrame) -> DataFrame:
    """Detections per country, year and satellite platform (legacy codes folded in)."""
    from emberlake.functions.labels import satellite_name

    return rows.groupBy("country", "acq_year", satellite_name("satellite").alias("satellite")).agg(
        F.count(F.lit(1)).alias("detections")
    )


# Confidence bands (percent): below 30 is low, 80 and above is high, NULL is missing.
LOW_CONFIDENCE_BELOW = 30
HIGH_CONFIDENCE_FROM = 80


def confidence_band(confidence: Column | str) -> Column:
    c = F.col(confidence) if isinstance(confidence, str) else confidence
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(c < LOW_CONFIDENCE_BELOW, F.lit("low"))
        .when(c >= HIGH_CONFIDENCE_FROM, F.lit("high"))
        .otherwise(F.lit("nominal"))
    )


def confidence_bands(rows: DataFrame) -> DataFrame:
    """Detections per country, year, label and confidence band."""
    return rows.groupBy(*PROFILE_KEYS, confidence_band("confidence").alias("confidence_band")).agg(
        F.count(F.lit(1)).alias("detections")
    )


def repeat_sightings(rows: DataFrame) -> DataFrame:
    """Per country, year and label: cells seen, cells seen on two or more UTC days, and their share.

    Aggregates (group, cell, day), then (group, cell), then the group; each level
    combines on the map side, so a hot group is spread over its cells and days.
    """
    lat_cell = F.floor(F.col("latitude") * 10.0).alias("lat_cell")
    lon_cell = F.floor(F.col("longitude") * 10.0).alias("lon_cell")
    day = F.to_date("acq_timestamp").alias("day")
    cell_days = rows.groupBy(*PROFILE_KEYS, lat_cell, lon_cell, day).agg(F.count(F.lit(1)).alias("n"))
    per_cell = cell_days.groupBy(*PROFILE_KEYS, "lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("days"))
    return per_cell.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("days") >= 2).alias("repeat_cells"),
    ).withColumn("repeat_share", (F.col("repeat_cells") / F.col("cells")).cast("double"))


def recurring_cells(rows: DataFrame) -> DataFrame:
    """Per country and label: cells seen, cells seen in two or more consecutive years, and their share.

    Each cell's years are gathered in one aggregation keyed by cell (so a hot country
    spreads over its cells); the set holds at most one entry per year of the input's
    year range, and a cell recurs when some year's predecessor is also in its set.
    """
    keys = ["country", LABEL]
    lat_cell = F.floor(F.col("latitude") * 10.0).alias("lat_cell")
    lon_cell = F.floor(F.col("longitude") * 10.0).alias("lon_cell")
    per_cell = rows.groupBy(*keys, lat_cell, lon_cell).agg(F.collect_set("acq_year").alias("years"))
    recurs = F.exists("years", lambda y: F.array_contains(F.col("years"), y - 1))
    return per_cell.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(recurs).alias("recurring_cells"),
    ).withColumn("recurring_share", (F.col("recurring_cells") / F.col("cells")).cast("double"))
