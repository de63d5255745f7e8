"""Column expressions: every function takes and returns a ``Column``.

They compile to native Spark expressions, so cleaning a whole table stays
inside whole-stage code generation with no Python on the executors.
"""

from candlewick.functions.parsing import (
    compat_amount,
    compat_percent,
    parse_amount,
    parse_bar_date,
    parse_grouped_number,
    parse_percent,
    parse_place,
    parse_suffixed_volume,
    split_name,
)
from candlewick.functions.labels import (
    day_label,
    direction,
    display_label,
    minute_label,
    parse_time,
    second_label,
    time_label,
    utc_date,
    utc_midnight,
)

__all__ = [
    "compat_amount", "compat_percent", "parse_amount", "parse_bar_date",
    "parse_grouped_number", "parse_percent", "parse_place", "parse_suffixed_volume",
    "split_name", "day_label", "direction", "display_label", "minute_label", "second_label",
    "time_label", "parse_time",
    "utc_date", "utc_midnight",
]
