"""Tables that jobs write, kept as a log of changes in the session's workspace.

Every write puts its rows in a folder of their own and then adds a change to the
table's log: a small file that names the folder and says whether it replaces, extends
or renews a part of the table.  Reading plays the changes back from the last replacement
on.  A frame therefore keeps reading the table as it was, whatever is written later, and
writers that overlap all succeed, since none touches another's files.  Nothing is ever
removed; a storage rule on old folders can do that once no job reads them.

Rolling rows can be stored folded, one for each stretch of days that a customer's orders
in view stay the same.  Readers get every day's row all the same.
"""

from __future__ import annotations

import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.operators.pointintime import REPEATS, unfold
from ltvforge.session import file_system, table_path
from ltvforge.spec import WindowSpec

PART = "__part"
# Folders of folded rows lie in one that is named after the days from anchor to anchor.
FOLDED = "folded-"


class TableNotFoundError(FileNotFoundError):
    """The table was never written, or it was dropped."""


REPLACE, APPEND, RENEW, DROP = "replace", "append", "renew", "drop"


def _log(spark: SparkSession, name: str, kind: str, schema: T.StructType | None, parts: dict[str, str]) -> None:
    """Add a change; ``parts`` are folders by the partition they hold, or by themselves."""
    files, path = file_system(spark, f"{table_path(spark, name)}/log/{time.time_ns():020d}-{uuid.uuid4().hex}")
    stream = files.create(path, False)
    # The last line tells readers that the file is whole.
    stream.write(bytearray(f"{json.dumps([kind, schema and schema.json(), parts])}\nend".encode()))
    stream.close()


def _state(spark: SparkSession, name: str) -> tuple[str | None, dict[str, str]]:
    """Columns and folders of a table as its log has them; no columns if there is no table."""
    files, folder = file_system(spark, f"{table_path(spark, name)}/log")
    changes = []
    for path in sorted((str(s.getPath()) for s in files.listStatus(folder)), reverse=True) if files.exists(folder) else []:
        stream = files.open(file_system(spark, path)[1])
        try:
            text, _, end = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").rpartition("\n")
        finally:
            stream.close()
        if end == "end":
            changes.append(json.loads(text))
            if changes[-1][0] in (REPLACE, DROP):
                break
    schema, parts = None, {}
    for kind, columns, added in reversed(changes):
        schema = schema if kind == APPEND and schema else columns
        parts = parts | added
    return schema, parts


def written_table(spark: SparkSession, name: str) -> DataFrame:
    """The table as it is now; raises :class:`TableNotFoundError` if there is none."""
    schema, parts = _state(spark, name)
    if schema is None:
        raise TableNotFoundError(f"no table named {name!r}")
    return _read(spark, T.StructType.fromJson(json.loads(schema)), list(parts.values()))


def _read(spark: SparkSession, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    stored: dict[str, list[str]] = {}
    for folder in folders:
        kind = folder.split("/")[-2]
        stored.setdefault(kind if kind.startswith(FOLDED) else "", []).append(folder)
    frames = []
    for kind, found in stored.items():
        if kind:
            repeated = T.StructType([*schema.fields, T.StructField(REPEATS, T.IntegerType())])
            rows = unfold(spark.read.schema(repeated).parquet(*found), WindowSpec(step_days=int(kind.removeprefix(FOLDED))))
        else:
            rows = spark.read.schema(schema).parquet(*found)
        # Partition columns come last in storage; the table keeps its own order.
        frames.append(rows.select(*(F.col(f"`{name}`") for name in schema.names)))
    return reduce(DataFrame.union, frames)


def table_exists(spark: SparkSession, name: str) -> bool:
    return _state(spark, name)[0] is not None


def _folder(spark: SparkSession, name: str, kind: str = "data") -> str:
    return f"{table_path(spark, name)}/{kind}/{uuid.uuid4().hex}"


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as table ``name`` instead of any earlier content, in files of at most ``file_rows`` rows (0: any)."""
    spark, folder = df.sparkSession, _folder(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", file_rows).partitionBy(*partition_by or []).parquet(folder)
    _log(spark, name, REPLACE, df.schema, {folder: folder})
    return _read(spark, df.schema, [folder])


def replace_rolling_table(folded: DataFrame, name: str, window: WindowSpec, file_rows: int = 0) -> DataFrame:
    """``replace_table`` with the rows that a folded rolling table stands for, which is stored as it is."""
    spark, folder = folded.sparkSession, _folder(folded.sparkSession, name, f"{FOLDED}{window.step_days}")
    folded.write.option("maxRecordsPerFile", file_rows).parquet(folder)
    schema = folded.drop(REPEATS).schema
    _log(spark, name, REPLACE, schema, {folder: folder})
    return _read(spark, schema, [folder])


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Add ``df`` to table ``name``, creating it when missing; earlier rows stay."""
    spark, folder = df.sparkSession, _folder(df.sparkSession, name)
    df.write.parquet(folder)
    _log(spark, name, APPEND, df.schema, {folder: folder})
    return written_table(spark, name)


def replace_partition(df: DataFrame, name: str, partition_col: str) -> DataFrame:
    """Replace only the partitions of ``partition_col`` present in ``df``; others stay."""
    spark, folder = df.sparkSession, _folder(df.sparkSession, name)
    df.withColumn(PART, F.col(partition_col)).write.partitionBy(PART).parquet(folder)
    files, path = file_system(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(path)]
    _log(spark, name, RENEW, df.schema, {n: f"{folder}/{n}" for n in names if n.startswith(PART)})
    return written_table(spark, name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Make the table missing from now on; dropping a missing one is no error."""
    if table_exists(spark, name):
        _log(spark, name, DROP, None, {})
