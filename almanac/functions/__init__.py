"""Column helpers: pure expressions that stay inside whole-stage codegen."""

from almanac.functions.dates import date_label, date_list, epoch_ms, iso_week, weekday
from almanac.functions.numeric import (
    clamp,
    hundredths,
    nan_to_null,
    parse_measure,
    rnd,
    round_ratio_half_even,
)

__all__ = [
    "clamp",
    "date_label",
    "date_list",
    "epoch_ms",
    "hundredths",
    "iso_week",
    "nan_to_null",
    "parse_measure",
    "rnd",
    "round_ratio_half_even",
    "weekday",
]
