"""State that later runs continue from: new sheets, first arrivals, damaged files."""

import pytest
from pyspark.sql import functions as F

from listwright.functions.text import normalize_address
from listwright.operators.common import keep_first, read_if_written
from listwright.plans import combining
from listwright.sources.tables import read_table
from listwright.streaming import jobs


def _tables(spark, source, folder, sheets):
    """The tables with only the first `sheets` sheets uploaded."""
    for name in ("sheets", "contact_rows", "block_rules"):
        df = read_table(spark, source, name)
        if name == "sheets":
            df = df.orderBy("sheet_id").limit(sheets)
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_sheets_uploaded_later_are_merged(spark, sf0001, tmp_path):
    few = _tables(spark, sf0001, tmp_path / "few", 2)
    more = _tables(spark, sf0001, tmp_path / "more", 4)
    state = str(tmp_path / "state")
    combining.upsert_contact_master(spark, few, state_dir=state).count()
    grown = combining.upsert_contact_master(spark, more, state_dir=state)
    once = combining.upsert_contact_master(spark, more, state_dir=str(tmp_path / "once"))
    assert sorted(map(str, grown.collect())) == sorted(map(str, once.collect()))
    again = combining.upsert_contact_master(spark, more, state_dir=state)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))


def test_stream_keeps_the_first_arrival_also_after_a_restart(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "contact_rows").distinct()
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    half = rows.agg(F.percentile_approx("row_id", 0.5)).first()[0]
    parts = [rows.where(F.col("row_id") <= half), rows.where(F.col("row_id") > half)]
    want = {}
    for part in parts:  # rows arrive in any order within a file
        part.orderBy(F.rand(1)).coalesce(1).write.mode("append").parquet(landing)
        got = {r.email: r.row_id for r in jobs.stream_clean_list(spark, landing, state).collect()}
        first = keep_first(part.withColumn("a", normalize_address("email")), ["a"],
                           ["received_at", "row_id"])
        want = {r.a: r.row_id for r in first.collect()} | want
        assert got and all(want[email] == row_id for email, row_id in got.items())


def test_a_missing_table_is_none_and_a_damaged_one_fails(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="CANNOT_READ_FILE"):
        read_if_written(spark, str(tmp_path / "bad")).count()
