"""Data-quality checks of the stored table, per location.

Every check is computed from one shared aggregate per key plus one per (key, date) for the
duplicate count, so the six checks cost two partial aggregates over one scan.  A failing check
never stops the others.  NaN counts as missing everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.numeric import nan_to_null
from almanac.schema import (
    CATEGORY,
    CLEAN_COLUMNS,
    DATE,
    DOUBLE_COLUMNS,
    LOCATION,
    PROB,
    REQUIRED_COLUMNS,
    TMAX,
    TMIN,
    TOTAL,
)


@dataclass(frozen=True)
class QualityRules:
    expected_rows: int = 28
    row_count_mode: str = "at_least"  # or "exact"
    temperature_low: float = -30.0
    temperature_high: float = 120.0
    probability_low: float = 0.0
    probability_high: float = 100.0
    total_low: float = 0.0


DEFAULT_RULES = QualityRules()

CHECK_NAMES = ("row_count", "nulls", "duplicates", "temperature_range", "precipitation_range", "schema")
REPORT_COLUMNS = (LOCATION, "check_no", "check", "passed", "observed", "all_passed", "detail")


def _missing(c: str, df: DataFrame) -> Column:
    col = F.col(c)
    if c in DOUBLE_COLUMNS or str(df.schema[c].dataType) in ("DoubleType()", "FloatType()"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def temperature_bad(rules: QualityRules = DEFAULT_RULES) -> Column:
    """A present max or min outside low..high (bounds allowed)."""
    out = F.lit(False)
    for c in (TMAX, TMIN):
        v = nan_to_null(F.col(c))
        out = out | F.coalesce((v < rules.temperature_low) | (v > rules.temperature_high), F.lit(False))
    return out


def precipitation_bad(rules: QualityRules = DEFAULT_RULES) -> Column:
    """A present probability outside 0..100 or a present negative total."""
    p, t = nan_to_null(F.col(PROB)), nan_to_null(F.col(TOTAL))
    prob_bad = F.coalesce((p < rules.probability_low) | (p > rules.probability_high), F.lit(False))
    total_bad = F.coalesce(t < rules.total_low, F.lit(False))
    return prob_bad | total_bad


def check_row_count(df: DataFrame, expected: int = 28, keys=(LOCATION,)) -> DataFrame:
    """Per key: row count, and whether it equals / reaches ``expected``."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("observed"))
    return agg.select(
        *keys,
        "observed",
        (F.col("observed") == expected).alias("passed_exact"),
        (F.col("observed") >= expected).alias("passed_at_least"),
    )


def location_coverage(locations: DataFrame, df: DataFrame, expected: int = 28) -> DataFrame:
    """The row-count check over registered places; a place with no rows observes 0 and fails."""
    counts = df.groupBy(LOCATION).agg(F.count(F.lit(1)).alias("_n"))
    joined = locations.select(LOCATION, "active").join(counts, LOCATION, "left")
    observed = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(LOCATION, "active", observed.alias("observed"), (observed >= expected).alias("passed"))


def location_data_freshness(
    locations: DataFrame, stored: DataFrame, payloads: DataFrame, as_of, max_age_days: int = 2
) -> DataFrame:
    """Per registered place: its latest stored date and landed fetch, and whether it went stale.

    ``stale`` flags an active place whose last landed response (any status) is missing or older
    than ``max_age_days`` before ``as_of``; ``last_ok`` is the last landing with status 200.
    """
    last_stored = stored.groupBy(LOCATION).agg(F.max(DATE).alias("last_stored_date"))
    landed = payloads.groupBy(LOCATION).agg(
        F.max("fetched_at").alias("last_landed"),
        F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("last_ok"),
    )
    joined = (
        locations.select(LOCATION, "active")
        .join(last_stored, LOCATION, "left")
        .join(landed, LOCATION, "left")
    )
    # The landing instant's UTC calendar day, whatever the session time zone.
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds("last_landed") / 86400).cast("int"))
    age = F.datediff(F.lit(as_of).cast("date"), landed_day)
    stale = F.col("active") & (F.col("last_landed").isNull() | (age > max_age_days))
    return joined.select(
        LOCATION, "active", "last_stored_date", "last_landed", "last_ok",
        age.alias("days_since_landing"), F.coalesce(stale, F.lit(False)).alias("stale"),
    )


def backup_drift(stored: DataFrame, backup: DataFrame, keys=(LOCATION, DATE)) -> DataFrame:
    """Per (location, date) in both the stored table and its backup: how far the copies differ.

    ``max_change_*`` is the largest absolute difference between a stored and a backup value of a
    measure, from per-key least and greatest values (no rows are paired); ``category_differs``
    says the two copies do not agree on one category.
    """
    measures = {"max": TMAX, "min": TMIN, "probability": PROB, "total": TOTAL}

    def side(df: DataFrame, tag: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(f"{tag}_rows")]
        for name, col in measures.items():
            v = nan_to_null(F.col(col))
            aggs += [F.min(v).alias(f"{tag}_lo_{name}"), F.max(v).alias(f"{tag}_hi_{name}")]
        aggs += [F.min(CATEGORY).alias(f"{tag}_lo_cat"), F.max(CATEGORY).alias(f"{tag}_hi_cat")]
        return df.groupBy(*keys).agg(*aggs)

    joined = side(stored, "s").join(side(backup, "b"), list(keys), "inner")
    changes = [
        F.greatest(F.col(f"s_hi_{n}") - F.col(f"b_lo_{n}"), F.col(f"b_hi_{n}") - F.col(f"s_lo_{n}")).alias(f"max_change_{n}")
        for n in measures
    ]
    same_cat = (
        (F.col("s_lo_cat") == F.col("s_hi_cat"))
        & (F.col("b_lo_cat") == F.col("b_hi_cat"))
        & (F.col("s_lo_cat") == F.col("b_lo_cat"))
    )
    return joined.select(
        *keys, "s_rows", "b_rows", *changes, (~F.coalesce(same_cat, F.lit(False))).alias("category_differs")
    ).withColumnsRenamed({"s_rows": "stored_rows", "b_rows": "backup_rows"})


def check_nulls(df: DataFrame, keys=(LOCATION,), columns=CLEAN_COLUMNS) -> DataFrame:
    """Per key and column: missing (NULL or NaN) cells; passes when all are 0."""
    agg = df.groupBy(*keys).agg(*[F.count_if(_missing(c, df)).alias(f"_m{i}") for i, c in enumerate(columns)])
    counts = [F.col(f"_m{i}") for i in range(len(columns))]
    worst = F.greatest(*counts) if len(counts) > 1 else counts[0]
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), counts[i].alias("missing")) for i, c in enumerate(columns)])
    stacked = agg.select(*keys, F.inline(per_column), (worst == 0).alias("location_passed"))
    return stacked.select(*keys, "column_name", "missing", "location_passed")


def _date_counts(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys, DATE).agg(F.count(F.lit(1)).alias("_copies"))


def check_duplicates(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per key: rows whose date is stored more than once, and how many such dates."""
    per_date = _date_counts(df, keys)
    repeated = F.col("_copies") > 1
    agg = per_date.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(repeated, F.col("_copies"))), F.lit(0)).cast("long").alias("observed"),
        F.count_if(repeated).alias("repeated_dates"),
    )
    return agg.withColumn("passed", F.col("observed") == 0)


def check_temperature_range(df: DataFrame, rules: QualityRules = DEFAULT_RULES, keys=(LOCATION,)) -> DataFrame:
    agg = df.groupBy(*keys).agg(F.count_if(temperature_bad(rules)).alias("observed"))
    return agg.withColumn("passed", F.col("observed") == 0)


def check_precipitation_range(df: DataFrame, rules: QualityRules = DEFAULT_RULES, keys=(LOCATION,)) -> DataFrame:
    agg = df.groupBy(*keys).agg(F.count_if(precipitation_bad(rules)).alias("observed"))
    return agg.withColumn("passed", F.col("observed") == 0)


def missing_names(columns, expected=REQUIRED_COLUMNS) -> list[str]:
    """Expected names absent from ``columns`` (exact, case-sensitive), in expected order."""
    present = set(columns)
    return [c for c in expected if c not in present]


def check_schema(spark: SparkSession, tables: dict[str, DataFrame], expected=REQUIRED_COLUMNS) -> DataFrame:
    """One row per named table: the expected names it lacks, their number and the verdict."""
    rows = []
    for name, df in tables.items():
        missing = missing_names(df.columns, expected)
        rows.append((name, len(missing), ", ".join(missing), not missing))
    return spark.createDataFrame(rows, "table_name string, observed int, missing string, passed boolean")


def duplicate_date_rows(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Every row of a (key, date) stored more than once, with ``copies`` and ``identical``.

    Identity is per column: all NULL, or none NULL with equal least and greatest value (NaN
    equals NaN), so no row needs to be compared with another row.
    """
    columns = [c for c in df.columns if c not in (*keys, DATE)]
    n = F.count(F.lit(1))
    same = [
        (F.count(F.col(c)) == 0) | ((F.count(F.col(c)) == n) & F.min(F.col(c)).eqNullSafe(F.max(F.col(c))))
        for c in columns
    ]
    identical = F.lit(True)
    for s in same:
        identical = identical & s
    groups = df.groupBy(*keys, DATE).agg(n.alias("copies"), identical.alias("identical")).where(F.col("copies") > 1)
    return df.join(groups, [*keys, DATE], "inner").select(*df.columns, "copies", "identical")


def out_of_range_rows(df: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Stored rows failing the temperature or precipitation range check, with which one."""
    flagged = df.select(*df.columns, temperature_bad(rules).alias("temperature_bad"),
                        precipitation_bad(rules).alias("precipitation_bad"))
    return flagged.where(F.col("temperature_bad") | F.col("precipitation_bad"))


def validation_report(df: DataFrame, rules: QualityRules = DEFAULT_RULES, keys=(LOCATION,)) -> DataFrame:
    """All six checks per key (check_no 1..6) with the key's overall verdict on every row.

    The schema check looks at the table's column names; a check that needs a missing column
    is reported as failed instead of raising, so every check always runs.
    """
    cols = set(df.columns)
    schema_missing = missing_names(df.columns)
    null_cells = F.lit(0)
    for c in CLEAN_COLUMNS:
        if c in cols:
            null_cells = null_cells + F.when(_missing(c, df), 1).otherwise(0)
    no_value = F.lit(None).cast("long")
    temp = F.count_if(temperature_bad(rules)) if {TMAX, TMIN} <= cols else no_value
    prec = F.count_if(precipitation_bad(rules)) if {PROB, TOTAL} <= cols else no_value
    if DATE in cols:
        # Two levels: per (key, date), then per key; the date level also yields the repeats.
        per_date = df.groupBy(*keys, DATE).agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(null_cells).alias("_nulls"),
            temp.alias("_temp"),
            prec.alias("_prec"),
        )
        joined = per_date.groupBy(*keys).agg(
            F.sum("_n").cast("long").alias("_rows"),
            F.sum("_nulls").cast("long").alias("_nulls"),
            F.sum("_temp").cast("long").alias("_temp"),
            F.sum("_prec").cast("long").alias("_prec"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("_dups"),
        )
    else:
        joined = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(null_cells).cast("long").alias("_nulls"),
            temp.alias("_temp"),
            prec.alias("_prec"),
        ).withColumn("_dups", no_value)

    exact = rules.row_count_mode == "exact"
    rows_pass = (F.col("_rows") == rules.expected_rows) if exact else (F.col("_rows") >= rules.expected_rows)
    n_missing = F.lit(len(schema_missing)).cast("long")
    passes = {
        1: rows_pass,
        2: F.col("_nulls") == 0,
        3: F.col("_dups") == 0,
        4: F.col("_temp") == 0,
        5: F.col("_prec") == 0,
        6: n_missing == 0,
    }
    passes = {k: F.coalesce(v, F.lit(False)) for k, v in passes.items()}
    observed = {1: F.col("_rows"), 2: F.col("_nulls"), 3: F.col("_dups"), 4: F.col("_temp"),
                5: F.col("_prec"), 6: n_missing}
    details = {
        1: F.format_string("%d rows, expected %s %d", F.col("_rows"),
                           F.lit("exactly" if exact else "at least"), F.lit(rules.expected_rows)),
        2: F.format_string("%d missing cells", F.col("_nulls")),
        3: F.format_string("%d rows on repeated dates", F.col("_dups")),
        4: F.format_string("%d rows outside %s..%s F", F.col("_temp"),
                           F.lit(str(rules.temperature_low)), F.lit(str(rules.temperature_high))),
        5: F.format_string("%d rows with probability outside 0..100 or a negative total", F.col("_prec")),
        6: F.lit("missing: " + (", ".join(schema_missing) or "none")),
    }
    all_passed = passes[1]
    for k in range(2, 7):
        all_passed = all_passed & passes[k]
    items = F.array(*[
        F.struct(
            F.lit(k).alias("check_no"),
            F.lit(CHECK_NAMES[k - 1]).alias("check"),
            passes[k].alias("passed"),
            observed[k].cast("long").alias("observed"),
            all_passed.alias("all_passed"),
            details[k].alias("detail"),
        )
        for k in range(1, 7)
    ])
    return joined.select(*keys, F.inline(items))


__all__ = [
    "CHECK_NAMES",
    "backup_drift",
    "location_data_freshness",
    "DEFAULT_RULES",
    "QualityRules",
    "check_duplicates",
    "check_nulls",
    "check_precipitation_range",
    "check_row_count",
    "check_schema",
    "check_temperature_range",
    "duplicate_date_rows",
    "location_coverage",
    "missing_names",
    "out_of_range_rows",
    "precipitation_bad",
    "temperature_bad",
    "validation_report",
]
