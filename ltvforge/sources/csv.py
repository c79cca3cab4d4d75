"""CSV exports with a header row and types inferred from the values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Value patterns of the inferred types (whole field, no surrounding spaces).
INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN = r"^(?i)(true|false)$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _raw(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def infer_types(raw: DataFrame, sample_fraction: float = 1.0) -> dict[str, str]:
    """Type of each text column from its non-empty values, in one aggregate pass.

    ``bigint`` when every value is a whole number that fits, ``double`` when
    every value is a number, ``boolean`` for true/false, ``timestamp`` for
    ISO timestamps, otherwise ``string``.  A column with no values is text.
    """
    probe = raw.sample(False, sample_fraction, 7) if sample_fraction < 1 else raw
    aggs = []
    for i, name in enumerate(raw.columns):
        c = F.col(f"`{name}`")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(c.rlike(INTEGER) & F.expr(f"try_cast(`{name}` AS BIGINT)").isNotNull()).alias(f"i{i}"),
            F.count_if(c.rlike(NUMBER)).alias(f"d{i}"),
            F.count_if(c.rlike(BOOLEAN)).alias(f"b{i}"),
            F.count_if(c.rlike(TIMESTAMP) & F.expr(f"try_cast(`{name}` AS TIMESTAMP)").isNotNull()).alias(f"t{i}"),
        ]
    row = probe.agg(*aggs).first()
    types = {}
    for i, name in enumerate(raw.columns):
        n = row[f"n{i}"]
        if n == 0:
            types[name] = "string"
        elif row[f"i{i}"] == n:
            types[name] = "bigint"
        elif row[f"d{i}"] == n:
            types[name] = "double"
        elif row[f"b{i}"] == n:
            types[name] = "boolean"
        elif row[f"t{i}"] == n:
            types[name] = "timestamp"
        else:
            types[name] = "string"
    return types


def read_csv(spark: SparkSession, path: str, sample_fraction: float = 1.0) -> DataFrame:
    """Read every CSV file under ``path``; the header names columns, values decide types.

    Empty fields are NULL.  Inference reads the data once more;
    ``sample_fraction`` below 1 bounds that pass on very large exports.
    """
    raw = _raw(spark, path)
    types = infer_types(raw, sample_fraction)
    return raw.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in types.items()])


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as UTF-8 CSV with a header, empty fields for NULL and microsecond ISO timestamps."""
    out = df.repartition(files) if files else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
