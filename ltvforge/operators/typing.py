"""Sort a transaction table's columns into feature kinds from its schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ltvforge.spec import TransactionSpec

NUMERIC = "numeric"
BOOLEAN = "boolean"
STRING = "string_or_categorical"
SKIPPED = "skipped"


@dataclass(frozen=True)
class FeatureColumns:
    """Feature columns by kind, in schema order, plus the columns that yield none."""

    numeric: tuple[str, ...] = ()
    boolean: tuple[str, ...] = ()
    string: tuple[str, ...] = ()
    skipped: tuple[str, ...] = ()
    floating: tuple[str, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.boolean + self.string


def kind_of(dtype: T.DataType) -> str:
    """Feature kind of a Spark type: numeric, boolean, text, or skipped."""
    if isinstance(dtype, T.BooleanType):
        return BOOLEAN
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return STRING
    return SKIPPED


def detect_feature_columns(
    df: DataFrame, spec: TransactionSpec, ignore: tuple[str, ...] = ()
) -> FeatureColumns:
    """Type the feature columns of ``df`` from its schema alone (no data is read).

    The customer and date columns are never features; columns in
    ``spec.ignore`` or ``ignore`` are dropped; the value column is a feature
    unless ignored.  Types other than numbers, booleans and text are
    reported as skipped.  Raises when no feature column remains.
    """
    dropped = {spec.customer_col, spec.date_col, *spec.ignore, *ignore}
    numeric, boolean, string, skipped, floating = [], [], [], [], []
    for field in df.schema.fields:
        if field.name in dropped:
            continue
        kind = kind_of(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            floating.append(field.name)
        {NUMERIC: numeric, BOOLEAN: boolean, STRING: string, SKIPPED: skipped}[kind].append(
            field.name
        )
    cols = FeatureColumns(tuple(numeric), tuple(boolean), tuple(string), tuple(skipped), tuple(floating))
    if not cols.features:
        raise ValueError("no feature columns: every column is a role, ignored or of an unusable type")
    return cols


def feature_column_table(
    spark: SparkSession, df: DataFrame, spec: TransactionSpec, ignore: tuple[str, ...] = ()
) -> DataFrame:
    """One row per non-role column: its name and feature kind (``skipped`` when none)."""
    detect_feature_columns(df, spec, ignore)
    dropped = {*spec.ignore, *ignore}
    rows = [
        (f.name, SKIPPED if f.name in dropped else kind_of(f.dataType))
        for f in df.schema.fields
        if f.name not in (spec.customer_col, spec.date_col)
    ]
    schema = "column_name string, kind string"
    return spark.createDataFrame(rows, schema)
