"""Rule-based advice for commuters, farmers and visitors, per location.

Each rule yields ``(key, insight, dates, amount, message)``: ``dates`` lists the first N
matching days as 'MMM dd' labels in series order (a date stored twice appears twice),
``amount`` counts every matching row.  A NULL or NaN value never satisfies a comparison.

A single date rule counts its matches in a partial aggregate, and a per-partition group limit
keeps only the first N of them before the shuffle.  The panels evaluate all their rules in one
pass: matches are counted per calendar day, so that copies of a date collapse before the shuffle,
then each key's days come together in one row from which every panel row is made.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.dates import date_list
from almanac.functions.numeric import clamp, hundredths, nan_to_null
from almanac.operators.keyed import join_on_keys
from almanac.operators.series import distinct_runs, first_n, order_columns
from almanac.schema import CLEAN_COLUMNS, DATE, LOCATION, PROB, TMAX, TMIN, TOTAL

ADVICE_COLUMNS = ("insight", "dates", "amount", "message")


@dataclass(frozen=True)
class OutdoorRules:
    """Outdoor score: 100 - weight x probability, then one temperature adjustment."""

    rain_weight: float = 0.6
    cold_below: float = 45.0  # max below this: -30
    cold_penalty: float = -30.0
    hot_above: float = 92.0  # else max above this: -20
    hot_penalty: float = -20.0
    pleasant_low: float = 65.0  # else max within low..high: +10
    pleasant_high: float = 85.0
    pleasant_bonus: float = 10.0
    best_min: float = 80.0  # best days score at least this
    best_k: int = 3
    avoid_below: float = 40.0  # days to avoid score below this
    streak_min: float = 70.0  # good-weather streak rows score at least this


@dataclass(frozen=True)
class DateRule:
    """A date-list rule: which rows match and how many dates to list (None: all, 0: none)."""

    insight: str
    predicate: Callable[[], Column]
    limit: int | None
    message: str  # format text: the dates label list (%s) then the count (%d); count only if not dated
    dated: bool = True


def _tmax() -> Column:
    return nan_to_null(F.col(TMAX))


def _tmin() -> Column:
    return nan_to_null(F.col(TMIN))


def _prob() -> Column:
    return nan_to_null(F.col(PROB))


def _total() -> Column:
    return nan_to_null(F.col(TOTAL))


def outdoor_score(rules: OutdoorRules = OutdoorRules()) -> Column:
    """0..100 outdoor score (int); NULL when the probability is missing."""
    tmax = _tmax()
    adjust = (
        F.when(tmax < rules.cold_below, rules.cold_penalty)
        .when(tmax > rules.hot_above, rules.hot_penalty)
        .when((tmax >= rules.pleasant_low) & (tmax <= rules.pleasant_high), rules.pleasant_bonus)
        .otherwise(0.0)
    )
    raw = F.lit(100.0) - _prob() * F.lit(rules.rain_weight) + adjust
    return clamp(F.rint(raw), 0.0, 100.0).cast("int")


@dataclass(frozen=True)
class Thresholds:
    """Defaults of every advice rule."""

    traffic_probability: float = 50.0  # probability >= this: high traffic risk
    commute_probability: float = 20.0  # probability below this and
    commute_max: float = 90.0  # max below this: best commute day
    wet_total: float = 0.1  # total above this: wet roads
    heat_max: float = 88.0  # max above this: heat advisory day
    frost_min: float = 32.0  # min below this: frost risk
    planting_low: float = 50.0  # max within low..high and
    planting_high: float = 85.0
    planting_probability: float = 40.0  # probability below this: planting day
    good_rainfall: float = 1.0  # total above this: good rainfall, else irrigate
    no_irrigation_total: float = 0.5  # day total above this: no irrigation needed
    outdoor: OutdoorRules = field(default_factory=OutdoorRules)


DEFAULTS = Thresholds()


def traffic_rules(t: Thresholds = DEFAULTS) -> list[DateRule]:
    return [
        DateRule("traffic_risk", lambda: _prob() >= t.traffic_probability, 3,
                 "Rain likely on the roads: %s; %d in all"),
        DateRule("best_commute", lambda: (_prob() < t.commute_probability) & (_tmax() < t.commute_max), 3,
                 "Dry and not too hot for driving to work: %s; %d in all"),
        DateRule("wet_roads", lambda: _total() > t.wet_total, 3,
                 "Measurable rain, longer braking distance: %s; %d in all"),
        DateRule("heat_advisory", lambda: _tmax() > t.heat_max, 0,
                 "%d hot afternoons ahead for cars and drivers", dated=False),
    ]


def frost_rule(t: Thresholds = DEFAULTS) -> DateRule:
    return DateRule("frost_risk", lambda: _tmin() < t.frost_min, None,
                    "Nights below freezing: %s; %d in all")


def planting_rule(t: Thresholds = DEFAULTS) -> DateRule:
    between = (_tmax() >= t.planting_low) & (_tmax() <= t.planting_high)
    return DateRule("planting_window", lambda: between & (_prob() < t.planting_probability), 4,
                    "Mild and mostly dry, fit for sowing: %s; %d in all")


def avoid_rule(t: Thresholds = DEFAULTS) -> DateRule:
    return DateRule("avoid_outdoor", lambda: outdoor_score(t.outdoor) < t.outdoor.avoid_below, 2,
                    "Low outdoor score, plan something indoors: %s; %d in all")


def _message(rule: DateRule, dates: Column, amount: Column) -> Column:
    count = amount.cast("long")
    return F.format_string(rule.message, dates, count) if rule.dated else F.format_string(rule.message, count)


def rule_matches(df: DataFrame, rules: list[DateRule], keys=(LOCATION,)) -> DataFrame:
    """One row per key and matched rule: insight, the dates label list and the match count."""
    tags = F.filter(
        F.array(*[F.when(r.predicate(), F.lit(r.insight)) for r in rules]), lambda x: x.isNotNull()
    )
    tagged = df.select(*keys, DATE, F.explode(tags).alias("insight"))
    counts = tagged.groupBy(*keys, "insight").agg(F.count(F.lit(1)).alias("amount"))

    listed = []
    limited = [r for r in rules if r.limit]
    if limited:
        cap = max(r.limit for r in limited)
        per_rule = F.lit(0)
        for r in limited:
            per_rule = F.when(F.col("insight") == r.insight, F.lit(r.limit)).otherwise(per_rule)
        firsts = first_n(
            tagged.where(F.col("insight").isin([r.insight for r in limited])), cap, [F.col(DATE)],
            (*keys, "insight"),
        ).where(F.col("rank") <= per_rule)
        listed.append(firsts.groupBy(*keys, "insight").agg(F.sort_array(F.collect_list(DATE)).alias("_dates")))
    unlimited = [r.insight for r in rules if r.limit is None]
    if unlimited:
        every = tagged.where(F.col("insight").isin(unlimited))
        listed.append(every.groupBy(*keys, "insight").agg(F.sort_array(F.collect_list(DATE)).alias("_dates")))

    out = counts
    if listed:
        dates = listed[0]
        for extra in listed[1:]:
            dates = dates.unionByName(extra)
        out = counts.join(dates, [*keys, "insight"], "left")
    else:
        out = counts.withColumn("_dates", F.lit(None).cast("array<date>"))
    message = F.lit(None).cast("string")
    for r in rules:
        text = _message(r, F.col("dates"), F.col("amount"))
        message = F.when(F.col("insight") == r.insight, text).otherwise(message)
    return (
        out.withColumn("dates", date_list("_dates"))
        .withColumn("amount", F.col("amount").cast("double"))
        .withColumn("message", message)
        .select(*keys, *ADVICE_COLUMNS)
    )


def first_n_dates(df: DataFrame, predicate: Column, n: int | None, keys=(LOCATION,)) -> DataFrame:
    """Per key with a matching row: the first ``n`` matching dates (None: all) and the match count."""
    rule = DateRule("match", lambda: predicate, n, "%s (%d days)")
    return rule_matches(df, [rule], keys).select(*keys, "dates", "amount")


def _single_rule(df: DataFrame, rule: DateRule, keys) -> DataFrame:
    return rule_matches(df, [rule], keys)


def traffic_risk_days(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    return _single_rule(df, traffic_rules(t)[0], keys)


def best_commute_days(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    return _single_rule(df, traffic_rules(t)[1], keys)


def wet_road_days(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    return _single_rule(df, traffic_rules(t)[2], keys)


def heat_advisory(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    return _single_rule(df, traffic_rules(t)[3], keys)


def planting_window(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    return _single_rule(df, planting_rule(t), keys)


def avoid_outdoor_days(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    return _single_rule(df, avoid_rule(t), keys)


def _repeated(days: Column, n: int | None = None) -> Column:
    """The dates of the first ``n`` rows (None: all) behind sorted day entries with row counts."""
    copies = lambda day: day["copies"].cast("int")
    if n is None:
        return F.flatten(F.transform(F.sort_array(days), lambda day: F.array_repeat(day[DATE], copies(day))))
    firsts = F.slice(F.sort_array(days), 1, n)
    few = F.transform(firsts, lambda day: F.array_repeat(day[DATE], F.least(copies(day), F.lit(n))))
    return F.slice(F.flatten(few), 1, n)


def _key_facts(df: DataFrame, rules: list[DateRule], t: Thresholds, keys, best: bool = False) -> DataFrame:
    """One row per key: ``_rain`` in exact hundredths, and per rule its match count and dates.

    With ``best`` also the best outdoor days: ``_best_count`` and, best first, ``_best_dates``.
    A key brings at most one row for each calendar day (and score, with ``best``) to the second
    aggregate, however many copies of a date are stored.
    """
    days = [*keys, DATE]
    if best:
        df, days = df.withColumn("_score", outdoor_score(t.outdoor)), [*days, "_score"]
    per_day = df.groupBy(*days).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(hundredths(TOTAL)).alias("_rain"),
        *[F.count_if(r.predicate()).alias(r.insight) for r in rules],
    )
    facts = [F.coalesce(F.sum("_rain"), F.lit(0)).alias("_rain")]
    lists = {}
    for r in rules:
        facts.append(F.sum(r.insight).alias(f"{r.insight}_count"))
        if r.dated:
            entry = F.struct(DATE, F.col(r.insight).alias("copies"))
            facts.append(F.collect_list(F.when(F.col(r.insight) > 0, entry)).alias(f"{r.insight}_dates"))
            lists[f"{r.insight}_dates"] = date_list(_repeated(F.col(f"{r.insight}_dates"), r.limit))
    if best:
        good = F.col("_score") >= t.outdoor.best_min
        entry = F.struct((-F.col("_score")).alias("order"), DATE, F.col("_rows").alias("copies"))
        facts.append(F.sum(F.when(good, F.col("_rows"))).alias("_best_count"))
        facts.append(F.collect_list(F.when(good, entry)).alias("_best_dates"))
        lists["_best_dates"] = date_list(_repeated(F.col("_best_dates"), t.outdoor.best_k))
    return per_day.groupBy(*keys).agg(*facts).withColumns(lists)


def _panel_row(insight, dates: Column | None, amount: Column, message: Column) -> Column:
    return F.struct(
        (F.lit(insight) if isinstance(insight, str) else insight).alias("insight"),
        (F.lit(None) if dates is None else dates).cast("string").alias("dates"),
        amount.cast("double").alias("amount"),
        message.alias("message"),
    )


def _rule_row(rule: DateRule) -> Column:
    """The rule's row, NULL for a key without a match."""
    count = F.col(f"{rule.insight}_count")
    dates = F.col(f"{rule.insight}_dates") if rule.dated else None
    return F.when(count > 0, _panel_row(rule.insight, dates, count, _message(rule, dates, count)))


def _frost_row(t: Thresholds) -> Column:
    none = _panel_row("no_frost", None, F.lit(0), F.lit("All nights stay at or above freezing"))
    return F.coalesce(_rule_row(frost_rule(t)), none)


def _rain_row(t: Thresholds) -> Column:
    total = F.col("_rain").cast("double") / F.lit(100.0) + F.lit(0.0)
    good = total > t.good_rainfall
    message = F.when(good, F.format_string("Rain supplies %.2f inches over the period", total)).otherwise(
        F.format_string("Only %.2f inches of rain over the period; fields need water", total)
    )
    return _panel_row(F.when(good, "good_rainfall").otherwise("irrigate"), None, total, message)


def frost_risk(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    """Every key: all frost dates (min below 32), or one ``no_frost`` row with amount 0."""
    return _key_facts(df, [frost_rule(t)], t, keys).select(*keys, F.inline(F.array(_frost_row(t))))


def rainfall_advice(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    """Every key: rounded rainfall total and ``good_rainfall`` (> 1.0) or ``irrigate``."""
    rain = df.groupBy(*keys).agg(F.coalesce(F.sum(hundredths(TOTAL)), F.lit(0)).alias("_rain"))
    return rain.select(*keys, F.inline(F.array(_rain_row(t))))


def no_irrigation_days(df: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Every stored day with more than half an inch of precipitation."""
    return df.where(_total() > t.no_irrigation_total).select(LOCATION, DATE, TOTAL)


def scored(df: DataFrame, rules: OutdoorRules = OutdoorRules()) -> DataFrame:
    """Every row with its outdoor ``score``."""
    return df.select(LOCATION, DATE, TMAX, PROB, outdoor_score(rules).alias("score"))


def top_outdoor_days(df: DataFrame, rules: OutdoorRules = OutdoorRules(), keys=(LOCATION,)) -> DataFrame:
    """Per key: the k best days scoring at least ``best_min``; ties to the earlier date."""
    good = df.withColumn("score", outdoor_score(rules)).where(F.col("score") >= rules.best_min)
    order = [F.col("score").desc(), *order_columns()]
    top = first_n(good, rules.best_k, order, keys)
    return top.select(*keys, F.col("rank").cast("int").alias("rank"), DATE, "score")


def longest_streak(df: DataFrame, rules: OutdoorRules = OutdoorRules(), keys=(LOCATION,)) -> DataFrame:
    """Per key: most consecutive rows (series order) scoring at least ``streak_min``.

    Works on distinct rows with copy counts: copies are adjacent in the order, so a run's
    length is the sum of its rows' copies.  A NULL score breaks a run.
    """
    columns = [*keys, *[c for c in CLEAN_COLUMNS if c in df.columns and c not in keys]]
    runs = distinct_runs(df.select(*columns), keys, columns)
    score = outdoor_score(rules)
    good = F.coalesce(score >= rules.streak_min, F.lit(False))
    w = Window.partitionBy(*keys).orderBy(*order_columns()).rowsBetween(Window.unboundedPreceding, 0)
    with_run = runs.withColumn("_good", good).withColumn(
        "_run", F.sum(F.when(F.col("_good"), 0).otherwise(1)).over(w)
    )
    per_run = with_run.groupBy(*keys, "_run").agg(
        F.sum(F.when(F.col("_good"), F.col("copies")).otherwise(0)).alias("_len")
    )
    return per_run.groupBy(*keys).agg(F.coalesce(F.max("_len"), F.lit(0)).cast("int").alias("streak"))


def _best_rows() -> list[Column]:
    """Three rows for a key with best days: two tips with the dates, one without."""
    count, dates = F.col("_best_count"), F.col("_best_dates")
    rows = [
        _panel_row("sightseeing_downtown", dates, count,
                   F.format_string("City walks suit %s; %d days reach the top scores", dates, count)),
        _panel_row("sightseeing_park", dates, count, F.format_string("Open-air sights suit %s", dates)),
        _panel_row("airport_delays", None, count,
                   F.lit("Flights should run to schedule on the top-scoring days")),
    ]
    return [F.when(count > 0, row) for row in rows]


def _panel(audience: str, rows: list[Column]) -> Column:
    """A key's panel as an array: the rows that apply, numbered from 1."""
    return F.transform(
        F.filter(F.array(*rows), lambda row: row.isNotNull()),
        lambda row, i: F.struct(
            F.lit(audience).alias("audience"), (i + 1).alias("position"), *[row[c].alias(c) for c in ADVICE_COLUMNS]
        ),
    )


def _traffic_panel(t: Thresholds) -> Column:
    return _panel("traffic", [_rule_row(r) for r in traffic_rules(t)])


def _agriculture_panel(t: Thresholds) -> Column:
    return _panel("agriculture", [_frost_row(t), _rain_row(t), _rule_row(planting_rule(t))])


def _tourism_panel(t: Thresholds) -> Column:
    streak = F.col("streak")
    pleasant = _panel_row("good_streak", None, streak, F.format_string("%d pleasant days in a row at most", streak))
    return _panel("tourism", [*_best_rows(), _rule_row(avoid_rule(t)), F.when(streak > 0, pleasant)])


def _with_streak(facts: DataFrame, df: DataFrame, t: Thresholds, keys) -> DataFrame:
    return join_on_keys(facts, longest_streak(df, t.outdoor, keys), keys, "left")


def best_outdoor_days(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    """Per key with days scoring at least 80: sightseeing and airport tips from the top 3."""
    facts = _key_facts(df, [], t, keys, best=True)
    return facts.select(*keys, F.inline(_panel("tourism", _best_rows()))).drop("audience")


def traffic_insights(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    """Traffic panel: risk days, best commute days, wet roads, heat advisory (each if any)."""
    facts = _key_facts(df, traffic_rules(t), t, keys)
    return facts.select(*keys, F.inline(_traffic_panel(t))).drop("audience")


def agriculture_insights(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    """Agriculture panel: frost risk (or none), rainfall advice, then the planting window."""
    facts = _key_facts(df, [frost_rule(t), planting_rule(t)], t, keys)
    return facts.select(*keys, F.inline(_agriculture_panel(t))).drop("audience")


def tourism_insights(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    """Tourism panel: best-day tips, days to avoid, then the good-weather streak if above 0."""
    facts = _with_streak(_key_facts(df, [avoid_rule(t)], t, keys, best=True), df, t, keys)
    return facts.select(*keys, F.inline(_tourism_panel(t))).drop("audience")


def insight_panels(df: DataFrame, t: Thresholds = DEFAULTS, keys=(LOCATION,)) -> DataFrame:
    """All three panels with an ``audience`` column, positions 1-based within each panel.

    The table is read twice: once for all rules, once for the streak, which needs the rows in order.
    """
    rules = [*traffic_rules(t), frost_rule(t), planting_rule(t), avoid_rule(t)]
    facts = _with_streak(_key_facts(df, rules, t, keys, best=True), df, t, keys)
    return facts.select(*keys, F.inline(F.concat(_traffic_panel(t), _agriculture_panel(t), _tourism_panel(t))))


__all__ = [
    "DEFAULTS",
    "OutdoorRules",
    "Thresholds",
    "agriculture_insights",
    "avoid_outdoor_days",
    "best_commute_days",
    "best_outdoor_days",
    "first_n_dates",
    "frost_risk",
    "heat_advisory",
    "insight_panels",
    "longest_streak",
    "no_irrigation_days",
    "outdoor_score",
    "planting_window",
    "rainfall_advice",
    "rule_matches",
    "scored",
    "top_outdoor_days",
    "tourism_insights",
    "traffic_insights",
    "traffic_risk_days",
    "wet_road_days",
]
