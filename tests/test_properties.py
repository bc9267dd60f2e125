"""Cleaning outcomes on generated dirty addresses equal a plain-Python
statement of the rules, and do not depend on partitioning."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from listwright.functions import rules
from listwright.operators import clean as C

PATTERN = re.compile(rules.EMAIL_PATTERN_JVM.replace(r"\z", r"\Z"))

# Generated addresses are made up: pieces of local parts, domains and dirt.
LOCALS = st.sampled_from(["ann", "Bo", "info", "sales", "a.b", "x+tag", "o'neil", "josé", ""])
DOMAINS = st.sampled_from(["x.io", "X.IO", "yopmail.com", "sub.mailinator.com", "a..b.com",
                           "c", "b@c.io", ""])
PADS = st.sampled_from(["", " ", "\t", "\r", "\xa0", "　"])
ADDRESS = st.one_of(
    st.none(),
    st.sampled_from(["", "   ", "nan", "NaN", "no-at-sign"]),
    st.builds(lambda p, l, d, q: f"{p}{l}@{d}{q}", PADS, LOCALS, DOMAINS, PADS),
)


def expected(addresses):
    disp, role = set(rules.DISPOSABLE_DOMAINS), set(rules.ROLE_NAMES)
    seen, out = set(), {}
    for rid, e in enumerate(addresses):
        a = None if e is None else e.strip(rules.WHITESPACE).lower()
        if a is None or a in ("", "nan"):
            out[rid] = "empty"
        elif a in seen:
            out[rid] = "duplicate"
        else:
            seen.add(a)
            if not PATTERN.match(a):
                out[rid] = "format"
            elif a.split("@", 1)[1] in disp:
                out[rid] = "disposable"
            elif a.split("@", 1)[0] in role:
                out[rid] = "role"
            else:
                out[rid] = "kept"
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ADDRESS, min_size=1, max_size=60))
def test_outcomes_match_plain_rules(spark, addresses):
    rows = spark.createDataFrame(list(enumerate(addresses)), "row_id BIGINT, email STRING")
    lists = C.block_lists(spark)
    want = expected(addresses)
    got = {r.row_id: r.outcome for r in C.cleaning_outcomes(rows, lists).collect()}
    assert got == want
    again = {r.row_id: r.outcome for r in C.cleaning_outcomes(rows.repartition(5), lists).collect()}
    assert again == want
    summary = C.cleaning_summary(rows.repartition(3), lists).first()
    assert summary.final_count == sum(1 for v in want.values() if v == "kept")
    assert summary.duplicates_removed == sum(1 for v in want.values() if v == "duplicate")
    survivors = {r.row_id for r in C.clean(rows, lists).collect()}
    assert survivors == {k for k, v in want.items() if v == "kept"}
