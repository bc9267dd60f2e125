"""Cleaning stages on hand-built rows, one edge case per row."""

from pyspark.sql import functions as F

from listwright.operators import clean as C

# Addresses made up for the test; each row exercises one rule.
EDGE_ROWS = [
    (1, " Ann@Example.com\t", "kept"),
    (2, "ann@example.com", "duplicate"),
    (3, None, "empty"),
    (4, "   ", "empty"),
    (5, "NAN", "empty"),
    (6, "no-at-sign", "format"),
    (7, "no-at-sign", "duplicate"),
    (8, "a@b@example.com", "format"),
    (9, "o'neil@example.com", "format"),
    (10, "josé@example.com", "format"),
    (11, "a@example.c", "format"),
    (12, "a..b@example..com", "kept"),
    (13, "admin@yopmail.com", "disposable"),
    (14, "x@sub.mailinator.com", "kept"),
    (15, "INFO@example.com", "role"),
    (16, "info.desk@example.com", "kept"),
    (17, "ann+tag@example.com", "kept"),
    (18, " bo@example.com", "kept"),
    (19, "ok@example.com\r", "kept"),
    (20, "line@example.com\n", "kept"),
]


def _rows(spark):
    return spark.createDataFrame([(r, e) for r, e, _ in EDGE_ROWS], "row_id BIGINT, email STRING")


def test_outcomes_per_row(spark):
    lists = C.block_lists(spark)
    got = {r.row_id: r.outcome for r in C.cleaning_outcomes(_rows(spark), lists).collect()}
    assert got == {r: o for r, _, o in EDGE_ROWS}


def test_survivors_are_normalized_first_rows(spark):
    lists = C.block_lists(spark)
    got = {(r.row_id, r.email) for r in C.clean(_rows(spark), lists).collect()}
    assert got == {
        (1, "ann@example.com"), (12, "a..b@example..com"), (14, "x@sub.mailinator.com"),
        (16, "info.desk@example.com"), (17, "ann+tag@example.com"), (18, "bo@example.com"),
        (19, "ok@example.com"), (20, "line@example.com"),
    }


def test_summary_counts_and_retention(spark):
    lists = C.block_lists(spark)
    s = C.cleaning_summary(_rows(spark), lists).first()
    assert (s.original_count, s.empty_removed, s.duplicates_removed, s.invalid_format,
            s.disposable_emails, s.role_based_emails, s.final_count) == (20, 3, 2, 5, 1, 1, 8)
    assert s.retention_rate == 40.0


def test_retention_ties_to_even(spark):
    from listwright.functions.text import retention_rate

    r = spark.range(1).select(retention_rate(F.lit(1), F.lit(16)).alias("r")).first().r
    assert r == 6.2


def test_cleaning_is_idempotent(spark):
    lists = C.block_lists(spark)
    once = C.clean(_rows(spark), lists)
    twice = C.clean(once, lists)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_user_rules_are_normalized_and_only_active(spark):
    rules = spark.createDataFrame(
        [(1, "disposable", "  Burner.TEST ", True), (2, "role", "Sales2", True),
         (3, "disposable", "kept.test", False)],
        "rule_id BIGINT, kind STRING, value STRING, active BOOLEAN",
    )
    lists = C.block_lists(spark, rules)
    rows = spark.createDataFrame(
        [(1, "a@burner.test"), (2, "sales2@x.io"), (3, "b@kept.test"), (4, "c@sub.burner.test")],
        "row_id BIGINT, email STRING",
    )
    got = {r.row_id: r.outcome for r in C.cleaning_outcomes(rows, lists).collect()}
    assert got == {1: "disposable", 2: "role", 3: "kept", 4: "kept"}


def test_copies_of_a_row_id_are_reported_once(spark):
    lists = C.block_lists(spark)
    rows = spark.createDataFrame([(1, "a@x.io"), (1, "a@x.io"), (2, "A@x.io")],
                                 "row_id BIGINT, email STRING")
    got = {r.row_id: (r.outcome, r.copies) for r in C.cleaning_outcomes(rows, lists).collect()}
    assert got == {1: ("kept", 2), 2: ("duplicate", 1)}
    s = C.cleaning_summary(rows, lists).first()
    assert (s.duplicates_removed, s.final_count) == (2, 1)


def test_mx_stage(spark):
    lists = C.block_lists(spark)
    dns = spark.createDataFrame(
        [("X.io.", "x.io", "mx", "10 mx.x.io"), ("y.io", "y.io", "TXT", "v=spf1 -all")],
        "domain STRING, host STRING, rtype STRING, rdata STRING",
    )
    rows = spark.createDataFrame([(1, "a@x.io"), (2, "b@y.io")], "row_id BIGINT, email STRING")
    got = {r.row_id: r.outcome for r in C.cleaning_outcomes(rows, lists, C.mx_domains(dns)).collect()}
    assert got == {1: "kept", 2: "no_mx"}


def test_missing_address_column_fails(spark):
    import pytest

    df = spark.createDataFrame([(1, "a@x.io")], "row_id BIGINT, mail STRING")
    with pytest.raises(ValueError):
        C.clean(df, C.block_lists(spark))


def test_long_block_lists_take_the_join_path(spark, monkeypatch):
    lists = C.block_lists(spark)
    rows = _rows(spark)
    small = sorted(C.cleaning_outcomes(rows, lists).collect())
    small_clean = sorted(C.clean(rows, lists).collect())
    monkeypatch.setattr(C, "LITERAL_LIST_MAX", 0)
    assert C.literal_lists(lists) is None
    assert sorted(C.cleaning_outcomes(rows, lists).collect()) == small
    assert sorted(C.clean(rows, lists).collect()) == small_clean
    checked = {r.row_id: r.check for r in C.row_checks(rows, lists).collect()}
    assert checked[13] == "disposable" and checked[15] == "role" and checked[1] is None
