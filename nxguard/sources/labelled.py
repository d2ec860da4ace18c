"""Labelled query rows: the fixed nine-column schema and its CSV form.

Lab runs deliver labelled traffic as headerless, unquoted comma-separated
text. Empty fields read back as NULL; the loader turns missing text fields
into empty strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("sec", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("thirdld", T.StringType()),
        T.StructField("sld", T.StringType()),
        T.StructField("tld", T.StringType()),
        T.StructField("src_ip", T.StringType()),
        T.StructField("label", T.DoubleType()),
    ]
)
LABELLED_COLUMNS = [f.name for f in LABELLED_SCHEMA.fields]
TEXT_COLUMNS = ("name", "thirdld", "sld", "tld")

_CSV_OPTIONS = {
    "sep": ",",
    "header": "false",
    "quote": "",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def conform_labelled(df: DataFrame) -> DataFrame:
    """Cast to the nine-column schema, in order; NULL text levels become ``""``."""
    cols = []
    for f in LABELLED_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in TEXT_COLUMNS:
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_labelled_csv(df: DataFrame, path: str) -> None:
    """Write rows as headerless, unquoted CSV; NULL and ``""`` both become empty fields.

    Doubles are written by Spark's shortest round-trip formatting, so they
    read back to the same value. Values must not hold commas or line breaks.
    """
    out = df.select(*LABELLED_COLUMNS)
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV with the declared schema, never inferring one."""
    reader = spark.read.schema(LABELLED_SCHEMA).options(**_CSV_OPTIONS).option("mode", "PERMISSIVE")
    return reader.csv(path)
