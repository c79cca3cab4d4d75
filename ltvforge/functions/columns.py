"""Scalar column expressions.

Everything here maps onto Spark built-ins so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.spec import DEFAULT_TEST_MAX_BUCKET, DEFAULT_VALIDATE_MAX_BUCKET

MICROS_PER_DAY = 86_400_000_000


def utc_date(df: DataFrame, name: str) -> Column:
    """Calendar date of a column, read in UTC whatever the session zone is.

    Timestamps with a zone are cut on UTC day boundaries from their epoch
    microseconds; zone-less timestamps and ISO strings go through
    ``to_date``; dates pass through.
    """
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, T.TimestampType):
        days = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
        return F.date_from_unix_date(days)
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(col)
    if isinstance(dtype, T.StringType):
        return F.to_date(col)
    raise TypeError(f"column {name!r} of type {dtype.simpleString()} is not a date")


def hash_bucket(customer: Column, buckets: int = 100) -> Column:
    """Stable bucket of a customer key in ``[0, buckets)``.

    The first eight hex digits of the MD5 of the key's text, read as an
    unsigned number, modulo ``buckets`` (``'42'`` falls in bucket 84).
    It depends on the key alone, so a customer never spans two splits.
    """
    head = F.substring(F.md5(customer.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(buckets)).cast("int")


def hash_split(
    bucket: Column,
    test_max: int = DEFAULT_TEST_MAX_BUCKET,
    validate_max: int = DEFAULT_VALIDATE_MAX_BUCKET,
) -> Column:
    """TEST for buckets up to ``test_max``, VALIDATE up to ``validate_max``, else TRAIN."""
    return (
        F.when(bucket <= test_max, F.lit("TEST"))
        .when(bucket <= validate_max, F.lit("VALIDATE"))
        .otherwise(F.lit("TRAIN"))
    )


def calendar_split(
    window_date: Column,
    bucket: Column,
    test_year: int,
    test_month: int,
    validate_max: int = DEFAULT_TEST_MAX_BUCKET,
) -> Column:
    """Calendar hold-out: anchors in one month are TEST, the rest split by bucket."""
    in_month = (F.year(window_date) == test_year) & (F.month(window_date) == test_month)
    return (
        F.when(in_month, F.lit("TEST"))
        .when(bucket <= validate_max, F.lit("VALIDATE"))
        .otherwise(F.lit("TRAIN"))
    )


def binary_label(future_value: Column, threshold: float = 1.0) -> Column:
    """1 when the future value is strictly above the threshold, else 0."""
    return F.when(future_value > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round like NumPy: ``rint(x * 10^p) / 10^p`` on the stored double.

    1.015 is stored just below 1.015, so it rounds to 1.01, unlike Spark's
    decimal-based ``round``/``bround``.
    """
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def distinct_list(values: Column) -> Column:
    """Sorted distinct values joined by single spaces, ends trimmed; NULL when empty.

    ``values`` is an array of distinct strings (for example a ``collect_set``).
    Strings compare by code point.
    """
    return F.when(
        F.size(values) > 0, F.trim(F.array_join(F.array_sort(values), " "))
    )


def clean_department_code(
    code: Column,
    null_codes: Sequence[str] = ("0",),
    aliases: Mapping[str, str] | None = None,
) -> Column:
    """Clean a department code as the shop systems wrote it.

    NULL stays NULL; the text before the first '.' is kept (``75.0`` gives
    ``75``); codes in ``null_codes`` mean "unknown" and become NULL; codes in
    ``aliases`` are replaced.  Nothing else changes: no trimming, no case.
    """
    aliases = {"FR75": "75"} if aliases is None else dict(aliases)
    head = F.substring_index(code, ".", 1)
    out = F.when(code.isNull(), F.lit(None).cast("string"))
    if null_codes:
        out = out.when(head.isin(list(null_codes)), F.lit(None).cast("string"))
    for source, target in aliases.items():
        out = out.when(head == F.lit(source), F.lit(target))
    return out.otherwise(head)


def pad_code(code: Column, width: int = 2, pad: str = "0") -> Column:
    """Left-pad a code to ``width`` only when it is shorter (``lpad`` would cut longer ones)."""
    return F.when(F.length(code) < width, F.lpad(code, width, pad)).otherwise(code)
