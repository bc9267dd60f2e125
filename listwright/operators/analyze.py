"""List statistics, distributions, relabelled value shares, histograms and
column profiles, all as grouped DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwright.functions.text import email_domain, normalize_address, strip_ws


def email_stats(df: DataFrame, email_col: str = "email") -> DataFrame:
    """total_emails (all rows), unique_emails (distinct raw non-null values) and
    duplicates (the difference, so null rows count as duplicates)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_emails"),
        F.count_distinct(F.col(email_col)).alias("unique_emails"),
    ).select(
        "total_emails", "unique_emails",
        (F.col("total_emails") - F.col("unique_emails")).alias("duplicates"),
    )


def domain_counts(df: DataFrame, email_col: str = "email", fold_case: bool = True) -> DataFrame:
    """(domain, count) of the raw address's second '@' token; rows without one
    are left out. `fold_case` compares domains ignoring case."""
    dom = email_domain(email_col)
    if fold_case:
        dom = F.lower(dom)
    return (
        df.select(dom.alias("domain"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_n(counts: DataFrame, key: str, n: int = 10, count_col: str = "count") -> DataFrame:
    """The `n` rows with the largest count, ties by key ascending, ranked 1..n."""
    order = [F.desc(count_col), F.asc(key)]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(key), F.col(count_col),
    )


def parse_label_mapping(spec: str | None) -> dict[str, str]:
    """'k=v, k2=v2' as a dict: pairs split on ',', each at its first '=',
    key and value stripped; pairs without '=' ignored; the last key wins."""
    mapping: dict[str, str] = {}
    for pair in (spec or "").split(","):
        if "=" not in pair:
            continue
        k, v = pair.split("=", 1)
        mapping[k.strip()] = v.strip()
    return mapping


def relabel(c: Column | str, mapping: dict[str, str]) -> Column:
    """Mapped text for values equal to a key; other values unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def top_values_share(df: DataFrame, column: str, mapping: dict[str, str] | None = None,
                     n: int = 10) -> DataFrame:
    """The `n` most frequent non-null values after relabelling, each with its
    percentage of the top-`n` total."""
    vals = df.select(relabel(F.col(column).cast("string"), mapping or {}).alias("value"))
    counts = vals.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("count")
    )
    top = counts.orderBy(F.desc("count"), F.asc("value")).limit(n)
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return top.select("value", "count", (F.col("count") * 100.0 / total).alias("pct"))


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """`bins` equal-width bins from min to max with counts, empty bins kept.

    A value x is in bin (number of edges lo + i*w, i < bins, at most x) - 1,
    so the maximum lands in the last bin. A constant column spans v +- 0.5.
    Only the two extremes travel to the driver; binning and counting are
    distributed.
    """
    x = F.col(column).cast("double")
    lo, hi = df.select(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    schema = "bin INT, lo DOUBLE, hi DOUBLE, count BIGINT"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    edges = [lo + i * w for i in range(bins)]
    b = sum((x >= F.lit(e)).cast("int") for e in edges) - 1
    counts = df.where(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        F.col("bin"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def category_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null category value, compared exactly."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("count")
    )


def split_summary(df: DataFrame, column: str) -> DataFrame:
    """Total rows, rows with a category, and distinct categories."""
    return df.agg(
        F.count(F.lit(1)).alias("original_rows"),
        F.count(column).alias("rows_with_category"),
        F.count_distinct(column).alias("categories"),
    )


def open_rate(df: DataFrame, category: str, flag: str) -> DataFrame:
    """Per category: rows, rows with a flag, rows flagged 'yes', and the rate."""
    yes = F.lower(strip_ws(flag)) == "yes"
    return df.where(F.col(category).isNotNull()).groupBy(category).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(flag).alias("flagged"),
        F.count(F.when(yes, F.lit(1))).alias("opened_yes"),
    ).withColumn("open_rate", F.try_divide(F.col("opened_yes").cast("double"), F.col("flagged")))


def profile_columns(df: DataFrame, order_col: str = "row_id", samples: int = 5) -> DataFrame:
    """Per column: distinct non-null values, split suitability, first samples.

    All columns are unpivoted into (column, value) pairs, counted with a
    partial aggregation, and only the first `samples` values per text column
    are kept, so no column's values are ever gathered in one place.
    """
    cols = df.columns
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    n_rows = df.count()
    pairs = df.select(
        F.col(order_col).alias("_ord"),
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                for c in cols
            ])
        ).alias("p"),
    ).select("_ord", "p.column", "p.value").where(F.col("value").isNotNull())
    firsts = pairs.groupBy("column", "value").agg(F.min("_ord").alias("_first"))
    distinct = firsts.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    ranked = firsts.where(F.col("column").isin(*text_cols)).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("column").orderBy("_first", "value"))
    ).where(F.col("_rn") <= samples)
    sample_lists = ranked.groupBy("column").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rn", "value"))), lambda s: s["value"]
        ).alias("samples")
    )
    spark = df.sparkSession
    positions = spark.createDataFrame(
        [(c, i) for i, c in enumerate(cols)], "column STRING, position INT"
    )
    return (
        positions.join(distinct, "column", "left")
        .join(sample_lists, "column", "left")
        .select(
            "column", "position",
            F.lit(n_rows).cast("long").alias("rows"),
            F.lit(len(cols)).cast("int").alias("columns"),
            F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
            ((F.coalesce("distinct", F.lit(0)) > 2)
             & (F.coalesce("distinct", F.lit(0)) < F.lit(0.5 * n_rows))).alias("suggested"),
            F.when(F.col("column").isin(*text_cols),
                   F.coalesce("samples", F.array().cast("array<string>")))
            .alias("samples"),
        )
    )


def distinct_domains(df: DataFrame, email_col: str = "email", id_col: str = "row_id") -> DataFrame:
    """Distinct domains of normalized addresses with first row id and row count."""
    dom = email_domain(normalize_address(email_col))
    return (
        df.select(dom.alias("domain"), F.col(id_col))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.min(id_col).alias("first_row_id"), F.count(F.lit(1)).alias("rows"))
    )
