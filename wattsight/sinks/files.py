"""File sinks: header CSV tables that read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Blanks inside values are data (appliance names keep them), so neither
# side trims; nulls are written as empty fields and read back as nulls, and
# empty strings are written as two quotes.  The reader takes an empty string for
# a null, so it is told to give two quotes as MARK, which is then replaced.
MARK = "\x01"
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Header CSV, replacing earlier output at ``path``; nested values become JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(*cols).write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a header CSV table with an explicit schema (no inference)."""
    df = spark.read.options(**_CSV_OPTIONS, emptyValue=MARK).schema(schema).csv(path)
    return df.select(*[F.when(F.col(c) != MARK, F.col(c)).when(F.col(c) == MARK, "").alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
