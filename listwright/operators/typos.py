"""Misspelled domains: names one typing error away from another, found without
comparing all pairs.

One error is a character inserted, deleted or replaced, or two neighbours swapped.
Names that far apart become equal when each loses at most one character, so every name
is listed with all of its shortened forms and only names with a form in common meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwright.operators.common import write_out


def _shortened(names: DataFrame) -> DataFrame:
    """Each name as it is (place 0) and without the character at each place."""
    forms = F.expr("""transform(sequence(0, length(name)), i -> struct(
        i as place, substring(name, i, if(i = 0, 0, 1)) as lost,
        concat(left(name, greatest(i - 1, 0)), substring(name, i + 1)) as form))""")
    return names.select("name", F.explode(forms).alias("f")).select("name", "f.*")


def one_error_apart(wrong: DataFrame, right: DataFrame) -> DataFrame:
    """(name, other): the names of `wrong` and those of `right` one error away."""
    a = write_out(_shortened(wrong.select("name")), "typo-forms")
    b = write_out(_shortened(right.select("name")).toDF("other", "at", "other_lost", "form"), "typo-forms")
    one_edit = "place = 0 or at = 0 or place = at or (abs(place - at) = 1 and lost = other_lost)"
    return a.join(b, "form").where(F.expr(one_edit) & (F.col("name") != F.col("other"))).select(
        "name", "other").distinct()


def suggest_domains(counts: DataFrame, live: DataFrame) -> DataFrame:
    """For each dead domain the live one that was most likely meant.

    `counts` has (domain, contacts), `live` the domains (mx_domain) that receive mail. Of
    several live domains one error away, the one with the most contacts is taken, then the
    first in binary order. Domains without any are left out.
    """
    marked = write_out(counts.join(live, F.col("domain") == F.col("mx_domain"), "left"), "typo-domains")
    names = marked.select(F.col("domain").alias("name"), F.col("mx_domain").isNotNull().alias("live"))
    pairs = one_error_apart(names.where("not live"), names.where("live"))
    best = F.min(F.struct((-F.col("contacts")).alias("less"), F.col("other").alias("suggestion"))).alias("best")
    chosen = pairs.join(counts, F.col("other") == F.col("domain")).groupBy("name").agg(best)
    return counts.join(chosen, F.col("domain") == F.col("name")).select(
        "domain", "contacts", "best.suggestion", (-F.col("best.less")).alias("suggestion_contacts"))
