"""Combining uploaded sheets and files into one list, with ordered dedupe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.functions.headers import detect_email_column, email_label
from listwright.functions.text import matches_email_format, strip_ws
from listwright.operators.common import broadcast_if_small, keep_first


def first_nonempty(*cols: str) -> tuple[Column, Column]:
    """(address, source): the first stripped column that is neither null nor ''."""
    stripped = [F.nullif(strip_ws(c), F.lit("")) for c in cols]
    address = F.coalesce(*stripped)
    source = F.lit(None).cast("string")
    for c, s in reversed(list(zip(cols, stripped))):
        source = F.when(s.isNotNull(), F.lit(c)).otherwise(source)
    return address, source


def sheets_with_address(sheets: DataFrame, formats: tuple[str, ...]) -> DataFrame:
    """(sheet_id, _has_addr) for sheets of the given formats."""
    return sheets.where(F.col("file_format").isin(*formats)).select(
        "sheet_id", email_label("header").isNotNull().alias("_has_addr")
    )


def combine(rows: DataFrame, sheets: DataFrame, formats: tuple[str, ...],
            order: str = "row_id") -> DataFrame:
    """Union of the given formats' sheets, deduplicated on the stripped,
    lower-cased address; the first row per address survives, all null
    addresses form one group, and the address keeps its original case."""
    inputs = sheets_with_address(sheets, formats)
    if inputs.where("_has_addr").limit(1).count() == 0:
        raise ValueError("no input has an address column")
    cols = rows.columns
    joined = rows.join(broadcast_if_small(inputs), "sheet_id")
    addr = F.when(F.col("_has_addr"), strip_ws("email"))
    keyed = joined.withColumn("_addr", addr).withColumn("_key", F.lower(F.col("_addr")))
    firsts = keep_first(keyed, ["_key"], [order])
    return firsts.select(*[F.col("_addr").alias(c) if c == "email" else F.col(c) for c in cols])


def refine_strict(rows: DataFrame, sheets: DataFrame, formats: tuple[str, ...],
                  order: str = "row_id") -> DataFrame:
    """Combine, take each row's first non-empty address, dedupe ignoring case
    (nulls as one group), then keep only well-formed addresses."""
    cols = rows.columns
    ids = broadcast_if_small(sheets.where(F.col("file_format").isin(*formats)).select("sheet_id"))
    address, _ = first_nonempty("email", "alt_email")
    keyed = rows.join(ids, "sheet_id", "left_semi").withColumn("_addr", address)
    firsts = keep_first(keyed.withColumn("_key", F.lower("_addr")), ["_key"], [order])
    valid = firsts.where(F.col("_addr").isNotNull() & matches_email_format("_addr"))
    return valid.select(*[F.col("_addr").alias(c) if c == "email" else F.col(c) for c in cols])


def workbook_key_labels(sheets: DataFrame, formats: tuple[str, ...]) -> DataFrame:
    """(file_id, key_label): the first address label over a file's sheets in
    sheet order, each header in order; files without one get a null label."""
    s = sheets.where(F.col("file_format").isin(*formats)).withColumn("_label", email_label("header"))
    return s.groupBy("file_id").agg(
        F.min_by(F.col("_label"), F.when(F.col("_label").isNotNull(), F.col("sheet_idx")))
        .alias("key_label")
    )


def refine_workbooks(rows: DataFrame, sheets: DataFrame, formats: tuple[str, ...],
                     order: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """(refined, failed): per file, stack its sheets and keep the first row per
    exact address; sheets without the file's key label give null addresses.
    Files with no key label are returned in `failed`."""
    labels = workbook_key_labels(sheets, formats)
    sheet_info = sheets.where(F.col("file_format").isin(*formats)).select(
        "sheet_id", "file_id", "header"
    ).join(labels, "file_id")
    ok = sheet_info.where(F.col("key_label").isNotNull()).select(
        "sheet_id", "file_id",
        F.array_contains(F.col("header"), F.col("key_label")).alias("_has")
    )
    failed = labels.where(F.col("key_label").isNull()).select(
        "file_id", F.lit("no email column").alias("reason")
    )
    cols = rows.columns
    joined = rows.join(broadcast_if_small(ok), "sheet_id")
    keyed = joined.withColumn("_addr", F.when(F.col("_has"), F.col("email")))
    firsts = keep_first(keyed, ["file_id", "_addr"], [order])
    refined = firsts.select(
        *[F.col("_addr").alias(c) if c == "email" else F.col(c) for c in cols], "file_id"
    )
    return refined, failed


def dedupe_first(rows: DataFrame, key: Column, order: str = "row_id") -> DataFrame:
    """The first row per key value in `order`; null keys form one group."""
    return keep_first(rows.withColumn("_key", key), ["_key"], [order]).drop("_key")


def _widen(types: list[str]) -> str:
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    distinct = sorted(set(types), key=types.index)
    if len(distinct) == 1:
        return distinct[0]
    if all(t in numeric for t in distinct):
        return "double" if any(t in ("float", "double") for t in distinct) else "bigint"
    return "string"


def union_inputs(frames: list[DataFrame], email_col: str | None = None) -> DataFrame:
    """Stack inputs by column name, in the order given, gaps filled with null.

    Each input's address column (found by its aliases) gets the name that it has in the
    first input with one, so 'email' and 'Email' are one column. Columns whose types
    differ are widened to a common number type, or else read as text. `_input`
    numbers the inputs from 0, so (`_input`, the input's own row order) keeps
    list order. No input, or none with an address column, is an error.
    """
    if not frames:
        raise ValueError("no input to combine")
    key = email_col or detect_email_column([c for f in frames for c in f.columns])
    renamed = []
    for f in frames:
        try:
            own = detect_email_column(f.columns) if key not in f.columns else key
        except ValueError:
            own = None
        renamed.append(f.withColumnRenamed(own, key) if own and own != key else f)
    types: dict[str, list[str]] = {}
    order: list[str] = []
    for f in renamed:
        for c, t in f.dtypes:
            if c not in types:
                types[c] = []
                order.append(c)
            types[c].append(t)
    target = {c: _widen(ts) for c, ts in types.items()}
    out = None
    for i, f in enumerate(renamed):
        cast = f.select(*[F.col(f"`{c}`").cast(target[c]).alias(c) for c in f.columns]).withColumn(
            "_input", F.lit(i))
        out = cast if out is None else out.unionByName(cast, allowMissingColumns=True)
    return out.select(*order, "_input")
