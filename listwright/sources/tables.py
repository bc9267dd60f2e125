"""Declared schemas of the contact tables and a reader that enforces them.

Reading with a declared schema means a missing or renamed column fails at
plan time instead of producing silently wrong results, and Parquet scans
read only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_VALID = T.StructType([T.StructField("valid", _B, True)])

SCHEMAS: dict[str, T.StructType] = {
    "sheets": _schema(
        ("sheet_id", _L), ("file_id", _L), ("file_name", _S), ("file_format", _S),
        ("sheet_idx", _I), ("sheet_name", _S), ("header", T.ArrayType(_S, True)),
        ("uploaded_at", _TS), ("uploader", _S),
    ),
    "contact_rows": _schema(
        ("row_id", _L), ("sheet_id", _L), ("row_idx", _I), ("email", _S),
        ("alt_email", _S), ("first_name", _S), ("last_name", _S), ("phone", _S),
        ("company", _S), ("industry", _S), ("opened", _S), ("amount", _D),
        ("signup_at", _TS), ("received_at", _TS), ("notes", _S),
    ),
    "list_members": _schema(
        ("member_id", _L), ("list_name", _S), ("email", _S), ("last_name", _S),
        ("phone", _S), ("amount", _D), ("added_at", _TS),
    ),
    "suppressions": _schema(
        ("entry_id", _L), ("email", _S), ("bounced", _S), ("unsubscribed", _S),
        ("complained", _S),
    ),
    "dns_records": _schema(
        ("domain", _S), ("host", _S), ("rtype", _S), ("rdata", _S), ("ttl", _I),
        ("fetched_at", _TS),
    ),
    "auth_results": _schema(
        ("check_id", _L), ("email", _S), ("overall_score", _D), ("spf", _VALID),
        ("dkim", _VALID), ("dmarc", _VALID),
        ("mx", T.StructType([T.StructField("valid", _B, True),
                             T.StructField("smtp_check", _S, True)])),
        ("error", _S), ("checked_at", _TS),
    ),
    "training_labels": _schema(
        ("label_id", _L), ("email", _S), ("label", _I), ("labeled_at", _TS), ("source", _S),
    ),
    "pasted_lines": _schema(
        ("line_id", _L), ("batch_id", _L), ("line_no", _I), ("line", _S),
    ),
    "block_rules": _schema(
        ("rule_id", _L), ("kind", _S), ("value", _S), ("active", _B), ("added_at", _TS),
    ),
}

CONTACT_COLUMNS: list[str] = SCHEMAS["contact_rows"].fieldNames()


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one contact table with its declared schema.

    Fails when a declared column is absent from the files, so that jobs never
    run on a table that lacks, say, its address column.
    """
    schema = SCHEMAS[name]
    path = table_path(base_dir, name)
    found = set(spark.read.parquet(path).columns)
    missing = [f for f in schema.fieldNames() if f not in found]
    if missing:
        raise ValueError(f"table {name} at {path} lacks columns {missing}")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessor for the tables under one folder: `Tables(spark, d).contact_rows`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.base_dir, name)
        return self._read[name]
