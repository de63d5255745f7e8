"""Parsing of display strings into typed values.

The listing shows money as text such as ``$ 1,234.50``, ``$ 8.20 M`` or
``2.341E-05`` and changes as ``-0.75%``. These expressions turn such text
into doubles with plain regular expressions and ``try_cast``, so bad input
becomes null instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that only decorate a number on the page: white space (the
#: non-breaking kind of web pages too), the dollar sign, thousands commas and
#: the percent sign.
DECORATION = r"[\s\p{Z}$,%]"

#: A signed decimal with an optional exponent (upper-cased input).
NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:E[+-]?\d+)?"

#: Magnitude suffixes of amounts: thousand, million, billion, trillion.
SUFFIX_SCALE = {"K": 1e3, "M": 1e6, "B": 1e9, "T": 1e12}

#: The legacy cleaning of older tick tables: keep only digits, dots, M and B.
COMPAT_KEEP = r"[^\d.MB]"
#: An unsigned decimal as that cleaning leaves it.
PLAIN_DECIMAL = r"^(?:\d+\.?\d*|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scaled(text: Column, suffixes: dict[str, float]) -> Column:
    """``text`` read as a number with an optional trailing magnitude letter.

    The letter is looked up in ``suffixes``; the rest must match ``NUMBER``.
    One pattern test per value, no capture groups: the suffix is found by
    looking at the last character.
    """
    factors = F.create_map(*[x for letter, factor in suffixes.items()
                             for x in (F.lit(letter), F.lit(factor))])
    scale = F.try_element_at(factors, F.substring(text, -1, 1))
    number = F.when(scale.isNotNull(), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    return F.when(number.rlike(f"^{NUMBER}$"),
                  number.try_cast("double") * F.coalesce(scale, F.lit(1.0)))


def json_values(c: Column | str, schema: T.DataType) -> Column:
    """The values that JSON text holds, as an array; null where it can't be read.

    Spark stops reading at the end of the first value. Inside brackets,
    anything that follows it breaks the array or adds to it.
    """
    return F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), T.ArrayType(schema))


def only_value(values: Column | str) -> Column:
    """The value of an array of one, else null."""
    return F.when(F.size(values) == 1, F.get(values, 0))


def parse_json(c: Column | str, schema: T.DataType) -> Column:
    """JSON text read by ``schema``, or null unless the whole text is one value."""
    return only_value(json_values(c, schema))


def parse_amount(c: Column | str) -> Column:
    """Money text to a double: ``$ 8.20 M`` is 8.2e6, ``12.34k`` is 12340.

    Decoration is removed and the rest upper-cased; it must then be a signed
    decimal with optional exponent and an optional K, M, B or T suffix.
    Anything else (empty, ``N/A``, ``1.2.3``) is null, and null stays null.
    """
    return _scaled(F.upper(F.regexp_replace(_col(c), DECORATION, "")), SUFFIX_SCALE)


def parse_percent(c: Column | str) -> Column:
    """Change text to a signed double in percent: ``-0.75%`` is -0.75."""
    text = F.upper(F.regexp_replace(_col(c), DECORATION, ""))
    return F.when(text.rlike(f"^{NUMBER}$"), text.try_cast("double"))


def parse_place(c: Column | str) -> Column:
    """Rank text to an integer; ``x`` or ``1.5`` give null."""
    return _col(c).try_cast("int")


def split_name(c: Column | str) -> tuple[Column, Column]:
    """``"Bitcoin\\nBTC"`` to (``Bitcoin``, ``BTC``); no newline gives a null symbol.

    The text is split at its first newline only and nothing is trimmed.
    """
    parts = F.split(_col(c), "\n", 2)
    return F.get(parts, 0), F.get(parts, 1)


def _read_plain(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def compat_amount(c: Column | str) -> Column:
    """The legacy amount cleaning, kept to reproduce values stored under it.

    Every character but digits, ``.``, ``M`` and ``B`` is dropped (so signs,
    exponents and K or T suffixes vanish); a trailing ``B`` scales by 1e9 and
    a trailing ``M`` by 1e6. Unreadable text is null rather than an error.
    """
    text = F.regexp_replace(_col(c), COMPAT_KEEP, "")
    return (F.when(text.endswith("B"), _read_plain(F.regexp_replace(text, "B", "")) * F.lit(1e9))
            .when(text.endswith("M"), _read_plain(F.regexp_replace(text, "M", "")) * F.lit(1e6))
            .otherwise(_read_plain(text)))


def compat_percent(c: Column | str) -> Column:
    """The legacy change cleaning: the sign is lost, ``-0.75%`` is 0.75."""
    return _read_plain(F.regexp_replace(_col(c), COMPAT_KEEP, ""))


def parse_grouped_number(c: Column | str) -> Column:
    """``"42,272.5"`` to 42272.5; exponents allowed; anything else null."""
    text = F.upper(F.regexp_replace(_col(c), r"[,\s\p{Z}]", ""))
    return F.when(text.rlike(f"^{NUMBER}$"), text.try_cast("double"))


def parse_suffixed_volume(c: Column | str) -> Column:
    """History volume text: ``"12,345.67K"`` is 12345670; ``-`` is null.

    Commas are removed and a K, M or B suffix in either case scales the number.
    """
    text = F.upper(F.regexp_replace(_col(c), r"[,\s\p{Z}]", ""))
    return _scaled(text, {k: SUFFIX_SCALE[k] for k in ("K", "M", "B")})


def parse_bar_date(c: Column | str) -> Column:
    """History bar dates are ``MM/dd/yyyy``; anything else is null."""
    return F.try_to_date(_col(c), "MM/dd/yyyy")
