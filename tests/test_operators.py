"""Operators on small hand-built inputs with known answers."""

import pytest
from pyspark.sql import functions as F
from listwright.functions.text import safe_file_name, safe_sheet_name
from listwright.operators import analyze as A
from listwright.operators import match as M
from listwright.operators import verify as V

# Addresses made up for the tests.
PAIR = [(1, " A@x.io"), (2, "a@x.io"), (3, None), (4, None)]


def _df(spark, rows, schema="row_id BIGINT, email STRING"):
    return spark.createDataFrame(rows, schema)


def test_email_stats_counts_nulls_as_duplicates(spark):
    s = A.email_stats(_df(spark, PAIR)).first()
    assert (s.total_emails, s.unique_emails, s.duplicates) == (4, 2, 2)


def test_domain_counts_fold_case_or_not(spark):
    df = _df(spark, [(1, "a@X.io"), (2, "b@x.io"), (3, "c"), (4, "d@"), (5, "e@f@g")])
    folded = {r.domain: r["count"] for r in A.domain_counts(df, fold_case=True).collect()}
    raw = {r.domain: r["count"] for r in A.domain_counts(df, fold_case=False).collect()}
    assert folded == {"x.io": 2, "": 1, "f": 1}
    assert raw == {"X.io": 1, "x.io": 1, "": 1, "f": 1}


def test_top_n_breaks_ties_by_key(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)],
                                   "domain STRING, count BIGINT")
    got = [(r["rank"], r.domain) for r in A.top_n(counts, "domain", 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_label_mapping_spec():
    assert A.parse_label_mapping("yes=opened, no = not opened,junk, yes=again") == {
        "yes": "again", "no": "not opened"}


def test_relabel_and_share(spark):
    df = spark.createDataFrame([(v,) for v in ["yes", "no", "maybe", None]], "opened STRING")
    got = {r.value: (r["count"], r.pct) for r in
           A.top_values_share(df, "opened", A.parse_label_mapping("yes=opened, no = not opened"))
           .collect()}
    assert set(got) == {"opened", "not opened", "maybe"}
    assert all(abs(p - 100 / 3) < 1e-9 for _, p in got.values())


def test_share_is_of_top_ten(spark):
    df = spark.createDataFrame([(f"v{i:02d}",) for i in range(12)], "opened STRING")
    rows = A.top_values_share(df, "opened").collect()
    assert len(rows) == 10 and all(r.pct == 10.0 for r in rows)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(i),) for i in range(21)] + [(None,)], "amount DOUBLE")
    got = [r["count"] for r in A.histogram(df, "amount").orderBy("bin").collect()]
    assert got == [1] * 19 + [2]
    const = spark.createDataFrame([(5.0,), (5.0,)], "amount DOUBLE")
    rows = A.histogram(const, "amount").orderBy("bin").collect()
    assert rows[0].lo == 4.5 and abs(rows[-1].hi - 5.5) < 1e-12 and sum(r["count"] for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "amount DOUBLE")
    assert A.histogram(empty, "amount").count() == 0


def test_profile_suggests_between_two_and_half(spark):
    rows = [(i, f"a{i % 2}", f"b{i % 3}", f"c{i % 4}", f"d{i % 5}") for i in range(10)]
    df = spark.createDataFrame(rows, "row_id BIGINT, two STRING, three STRING, four STRING, five STRING")
    got = {r.column: r.suggested for r in A.profile_columns(df).collect()}
    assert got == {"row_id": False, "two": False, "three": True, "four": True, "five": False}
    samples = {r.column: r.samples for r in A.profile_columns(df).collect()}
    assert samples["five"] == ["d0", "d1", "d2", "d3", "d4"]


def test_safe_names(spark):
    df = spark.createDataFrame([("R&D / Labs",), ("A/B",), ("AB",), ("***",), ("&" + "a" * 35,)],
                               "c STRING")
    got = [(r.f, r.s) for r in df.select(safe_file_name("c").alias("f"),
                                         safe_sheet_name("c").alias("s")).collect()]
    assert [g[0] for g in got[:4]] == ["RD__Labs", "AB", "AB", ""]
    assert got[4][1] == "a" * 30


def test_merge_last_source_row_and_target_wins(spark):
    src = spark.createDataFrame([(1, "a@x.io", "One", "Rome"), (2, "A@x.io", "Two", "Oslo")],
                                "row_id BIGINT, email STRING, name STRING, city STRING")
    tgt = spark.createDataFrame([(10, "a@X.io", None), (11, "", "x"), (12, None, "y")],
                                "member_id BIGINT, email STRING, city STRING")
    got = M.merge_by_email(src, tgt).collect()
    assert [(r.email, r.name, r.city, r.member_id) for r in got] == [("a@X.io", "Two", None, 10)]


def test_match_exact_membership(spark):
    rows = _df(spark, [(1, "a@x.io"), (2, "A@x.io"), (3, None)])
    pairs = spark.createDataFrame([("a@x.io", "t"), ("a@x.io", "t"), (None, "t")],
                                  "email STRING, list STRING")
    got = {r.row_id: (r.t, r.empty) for r in
           M.flag_memberships(rows, pairs, ["t", "empty"]).collect()}
    assert got == {1: ("yes", "no"), 2: ("no", "no"), 3: ("no", "no")}
    with pytest.raises(ValueError):
        M.flag_memberships(rows, pairs, ["email"])


def test_list_overlap_brute_force(spark):
    import itertools
    import random

    rng = random.Random(7)
    members = [(f"L{rng.randint(0, 4)}", f"u{rng.randint(0, 30)}@x.io") for _ in range(200)]
    df = spark.createDataFrame(members, "list_name STRING, email STRING")
    sets = {}
    for l, e in members:
        sets.setdefault(l, set()).add(e)
    want = {(a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(sorted(sets), 2)
            if sets[a] & sets[b]}
    got = {(r.list_a, r.list_b): r.shared for r in M.list_overlap(df).collect()}
    assert got == want


def test_verification_threshold(spark):
    rows = _df(spark, [(1, "a@x.io"), (2, "b@x.io"), (3, "c@x.io"), (4, None)])
    res = spark.createDataFrame(
        [(1, "a@x.io", 75.0, "2024-01-01"), (2, "b@x.io", 74.5, "2024-01-01"),
         (3, "a@x.io", 10.0, "2023-01-01")],
        "check_id BIGINT, email STRING, overall_score DOUBLE, d STRING",
    ).select("check_id", "email", "overall_score",
             F.lit(None).cast("struct<valid:boolean>").alias("spf"),
             F.lit(None).cast("struct<valid:boolean>").alias("dkim"),
             F.lit(None).cast("struct<valid:boolean>").alias("dmarc"),
             F.lit(None).cast("struct<valid:boolean,smtp_check:string>").alias("mx"),
             F.lit(None).cast("string").alias("error"),
             F.col("d").cast("timestamp_ntz").alias("checked_at"))
    got = {r.email: (r.status, r.auth_score, r.mx_smtp_check) for r in
           V.verify_addresses(rows, res).collect()}
    assert got == {"a@x.io": ("valid", 75.0, "unknown"), "b@x.io": ("not valid", 74.5, "unknown"),
                   "c@x.io": ("not valid", 0.0, "unknown")}
    with_status = {r.row_id: r.status for r in
                   V.attach_status(rows, V.verify_addresses(rows, res)).collect()}
    assert with_status == {1: "valid", 2: "not valid", 3: "not valid", 4: None}


def test_domain_score(spark):
    dns = spark.createDataFrame([
        ("a.io", "a.io", "MX", "10 mx.a.io"),
        ("a.io", "a.io", "txt", "v=spf1 -all"),
        ("a.io", "s1._domainkey.a.io", "TXT", "v=DKIM1; k=rsa; p="),
        ("a.io", "_dmarc.a.io.", "TXT", "v=DMARC1; p=none"),
        ("B.io", "s2._domainkey.b.io", "TXT", "v=DKIM1; p=ABC"),
        ("B.io", "b.io", "MX", "10 mx.b.io"),
        ("B.io", "b.io", "MX", "10 mx.b.io"),
    ], "domain STRING, host STRING, rtype STRING, rdata STRING")
    got = {r.domain: (r.mx_valid, r.spf_valid, r.dkim_valid, r.dmarc_valid, r.score, r.status)
           for r in V.domain_auth_score(dns).collect()}
    assert got == {"a.io": (True, True, False, True, 75, "valid"),
                   "b.io": (True, False, True, False, 50, "not valid")}


def test_union_inputs_aligns_names_and_types(spark):
    from listwright.operators.combine import union_inputs

    a = spark.createDataFrame([("a@x.io", 1, "555-0101")], "email STRING, n INT, phone STRING")
    b = spark.createDataFrame([("b@x.io", 2.5, 5550102)], "Email STRING, n DOUBLE, phone BIGINT")
    c = spark.createDataFrame([("c",)], "other STRING")
    got = union_inputs([a, b, c])
    assert got.columns == ["email", "n", "phone", "other", "_input"]
    assert dict(got.dtypes)["n"] == "double" and dict(got.dtypes)["phone"] == "string"
    rows = sorted(got.collect(), key=lambda r: r._input)
    assert [(r.email, r.phone, r._input) for r in rows] == [
        ("a@x.io", "555-0101", 0), ("b@x.io", "5550102", 1), (None, None, 2)]
    late = union_inputs([c, b, a])
    assert late.columns == ["other", "Email", "n", "phone", "_input"]
    assert {r.Email for r in late.collect()} == {None, "a@x.io", "b@x.io"}
    for frames in ([], [c]):
        with pytest.raises(ValueError):
            union_inputs(frames)


def test_first_nonempty_address(spark):
    from listwright.operators.combine import first_nonempty

    df = spark.createDataFrame(
        [(" a@x.io ", "b@x.io"), ("  ", " B@x.io"), (None, ""), ("", None)],
        "email STRING, alt_email STRING")
    address, source = first_nonempty("email", "alt_email")
    got = [(r.a, r.s) for r in df.select(address.alias("a"), source.alias("s")).collect()]
    assert got == [("a@x.io", "email"), ("B@x.io", "alt_email"), (None, None), (None, None)]
