"""Column helpers checked against brute-force Python on many values."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from almanac.functions.dates import date_label, epoch_ms, iso_week, weekday
from almanac.functions.numeric import round_ratio_half_even, rnd


def test_rounding_matches_numpy(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-200, 200), rng.choice([2, 3, 4])) for _ in range(5000)]
    values += [1.015, 0.125, 2.675, -0.005, 0.005, 79.996, 64.998]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (0, 1, 2):
        got = [r[0] for r in df.select(rnd("x", digits)).collect()]
        want = [float(np.round(v, digits)) + 0.0 for v in values]
        assert got == want


def half_even(num: int, den: int) -> int:
    q = Fraction(num, den)
    base = q.numerator // q.denominator
    rest = q - base
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and base % 2 == 1):
        return base + 1
    return base


def test_exact_ratio_rounding_matches_fractions(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**5)) for _ in range(3000)]
    pairs += [(5, 2), (7, 2), (-5, 2), (-7, 2), (1, 2), (-1, 2), (0, 3), (3, 6), (9, 6)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_even("n", "d")).collect()]
    assert got == [half_even(n, d) for n, d in pairs]
    assert spark.range(1).select(round_ratio_half_even(F.lit(5), F.lit(0))).first()[0] is None


def test_date_helpers(spark):
    import datetime as dt

    days = [dt.date(2024, 1, 5) + dt.timedelta(days=i) for i in range(0, 800, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(date_label("d"), date_label("d", "year"), date_label("d", "long"), iso_week("d"),
                     weekday("d"), epoch_ms("d")).collect()
    for d, (short, year, long_, week, wd, ms) in zip(days, rows):
        assert short == d.strftime("%b %d") and year == d.strftime("%b %d, %Y") and long_ == d.strftime("%B %d, %Y")
        assert week == str(d.isocalendar()[1]) and wd == d.strftime("%a")
        assert ms == (d - dt.date(1970, 1, 1)).days * 86_400_000


def test_measure_parsing_matches_python(spark):
    import re

    from almanac.functions.numeric import DECIMAL_PATTERN, parse_measure

    rng = random.Random(5)
    alphabet = "0123456789.-+eE nNa/−,x"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(4000)]
    texts += [" 12.5 ", "1e3", "-0", "+.5", "5.", "1.2.3", "NaN", "", None]

    def expected(t):
        if t is None:
            return None
        s = t.strip(" ")
        return float(s) if re.fullmatch(DECIMAL_PATTERN.strip("^$"), s) else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_measure("t")).collect()]
    assert got == [expected(t) for t in texts]
