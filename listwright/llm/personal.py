"""Personal data in documents: mail and IP addresses, card and phone numbers.

Fixed patterns find the base spans. They also seed a bootstrapped search for identifiers
that no pattern covers: words that label seeds ("tel: +1 ...") become lexical patterns,
and whatever else such a word labels is an instance. Patterns and instances form a graph.
Its scores are computed in rounds: a pattern is as good as its instances, seeds counting
fully, and an instance as good as its patterns. Instances of patterns that label hardly
anything but personal data are added as spans of that kind. Everything is done with
DataFrame functions.

A null text counts as empty and has no spans; offsets count code points, the end being
exclusive. Repeated rows are searched alike. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.operators.common import write_out

# In Java's syntax. Possessive quantifiers and the look at the character before keep the
# search linear in the text; \G lets a match begin right where the last one ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# What every match of a kind contains: texts without it aren't searched.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Groups of digits with single spaces, brackets, hyphens, slashes or dots between them. The
# last group isn't the start of a word, a time or the like.
GROUPED = (r"\+?\(?[0-9]{1,20}+(?:(?:\x20(?!\x20)|[()/-]|\.(?=[0-9])){1,4}+[0-9]{1,20}+){1,12}"
           r"(?![\p{L}\p{N}@:=#_%]|[./-][\p{L}\p{N}])")
# A label and what it labels: a number in groups, or all up to the next space.
LABELLED = rf"(?<!\p{{L}})\p{{L}}{{2,20}}\x20?[:=#]\x20{{0,2}}(?:{GROUPED}|[^\s,;<>]{{2,60}})"

ROUNDS = 3
SURE = 0.9
LEAST_SEEDS = 5


def _found(text: Column, pattern: str) -> Column:
    """array<struct<start, end, match>> of the non-overlapping matches."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    matched = F.filter(parts, lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(matched, start, add, lambda done: done["spans"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    digits = F.length(_digits(match))
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: p.rlike(r"^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return digits.between(14, 19) & F.call_function("luhn_check", _digits(match))
    return digits.between(10, 15) if kind == "phone" else F.lit(True)


def _spans_of(text: Column, kind: str) -> Column:
    """array<struct<start, kind, end>> of one kind."""
    valid = F.filter(_found(text, PATTERNS[kind]), lambda s: _valid(kind, s["match"]))
    spans = F.transform(valid, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    may = text.contains(HINTS[kind]) & (F.lit(kind == "email") | text.rlike("[0-9]"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.when(may, spans).otherwise(none)


def base_spans(text: Column) -> Column:
    """All base spans, by start and kind; a kind stands as its number."""
    return F.array_sort(F.concat(*[_spans_of(text, kind) for kind in KINDS]))


def _count_of(kind: str) -> Column:
    number = KINDS.index(kind)
    return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")


def span_list(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _discovered(labelled: DataFrame) -> DataFrame:
    """(row, start, kind, end) of labelled values that good patterns reveal.

    `labelled` holds row, pattern, instance, start, end and the kind of the base span
    that the value starts with, or null.
    """
    edges = write_out(labelled.groupBy("pattern", "instance").agg(
        F.max("kind").alias("kind"), F.count(F.lit(1)).alias("n")), "personal-edges")
    seeded = edges.where("kind is not null").groupBy("pattern", "kind").agg(
        F.sum("n").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    best = write_out(seeded.groupBy("pattern").agg(
        F.max_by("kind", F.struct("seeds", "kind")).alias("of")), "personal-patterns")
    graph = write_out(edges.join(best, "pattern").select(
        "pattern", "instance", "n", "of", (F.col("kind") == F.col("of")).alias("seed")), "personal-graph")
    instances = graph.groupBy("instance", "of").agg(
        F.max(F.when(F.col("seed"), 1.0).otherwise(0.0)).alias("score"))
    for _ in range(ROUNDS):
        patterns = write_out(graph.join(write_out(instances, "personal-instances"), ["instance", "of"])
                             .groupBy("pattern", "of").agg(
                                 (F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("good")),
                             "personal-scores")
        instances = graph.join(patterns, ["pattern", "of"]).groupBy("instance", "of").agg(
            F.greatest(F.max(F.when(F.col("seed"), 1.0).otherwise(0.0)), F.avg("good")).alias("score"))
    good = write_out(patterns.where(F.col("good") >= SURE), "personal-good")
    # A value is an identifier if it is long enough and holds some digits or an @.
    new = (F.length("instance") >= 5) & F.col("instance").rlike("@|[0-9].*[0-9].*[0-9]")
    return labelled.where(F.col("kind").isNull() & new).join(good, "pattern").select(
        "row", "start", F.col("of").alias("kind"), "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, base (spans of the fixed patterns) and spans (all)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    labelled = F.when(text.rlike("[:=#]"), F.filter(_found(text, LABELLED),
                                                    lambda s: s["match"].rlike("[0-9@]")))
    rows = write_out(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        base_spans(text).alias("base"), labelled.alias("labelled")), "personal-spans")
    value = F.regexp_extract("l.match", r"[:=#]\x20{0,2}(.*)$", 1)
    start = F.col("l.end") - F.length(value)
    inside = F.filter("base", lambda s: (s["start"] < F.col("l.end")) & (s["end"] > start))
    values = write_out(rows.where(F.size("labelled") > 0).withColumn("l", F.explode("labelled")).select(
        "row", F.lower(F.regexp_extract("l.match", r"^\p{L}+", 0)).alias("pattern"),
        value.alias("instance"), start.alias("start"), F.col("l.end").alias("end"),
        F.get(inside, F.lit(0))["kind"].alias("kind")), "personal-labelled")
    if values.isEmpty():
        return rows.select(F.col("id").alias(id_col), "base", F.col("base").alias("spans"))
    more = write_out(_discovered(values).groupBy("row").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("more")), "personal-more")
    return rows.join(more, "row", "left").select(
        F.col("id").alias(id_col), "base",
        F.when(F.col("more").isNull(), F.col("base"))
        .otherwise(F.array_sort(F.concat("base", "more"))).alias("spans"))


def list_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of base spans per kind and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")).cast("binary"), 256)
                        .alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
