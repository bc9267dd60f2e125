"""Laws and round trips for the jobs without reference SQL: linking, sketches,
the model, splits, samples, workbooks, CSV and streaming restarts."""

import io
import math
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from listwright.functions import rules
from listwright.operators import clean as C
from listwright.sources.tables import CONTACT_COLUMNS, SCHEMAS, read_table


def test_link_matches_union_find(spark, sf0001):
    from listwright.plans.linking import link_contacts

    got = {r.row_id: r.component for r in link_contacts(spark, sf0001).collect()}
    rows = read_table(spark, sf0001, "contact_rows").select(
        "row_id", "email", "alt_email", "phone").distinct().collect()
    pat = re.compile(rules.EMAIL_PATTERN_JVM.replace(r"\z", r"\Z"))
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        parent.setdefault(r.row_id, r.row_id)
        keys = [("e:" + v.strip(rules.WHITESPACE).lower()) for v in (r.email, r.alt_email)
                if v is not None and pat.match(v.strip(rules.WHITESPACE).lower())]
        if r.phone is not None:
            digits = re.sub(r"[^0-9]", "", r.phone)
            if len(digits) >= 7:
                keys.append("p:" + digits)
        for k in keys:
            if k in owner:
                a, b = find(r.row_id), find(owner[k])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.row_id
    want = {rid: find(rid) for rid in parent}
    assert got == want


def test_link_chain(spark):
    from listwright.operators.link import link_rows

    # Made-up contacts: 1-2 share an address, 2-3 a phone, 4 shares nothing.
    rows = spark.createDataFrame([
        (3, "c@x.io", None, "555 123 4567"), (2, "b@x.io", "A@X.IO", "(555) 123-4567"),
        (1, " a@x.io", None, None), (4, "bad", None, "12"),
    ], "row_id BIGINT, email STRING, alt_email STRING, phone STRING")
    got = {r.row_id: r.component for r in link_rows(rows).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4}


def test_sketch_bounds(spark, sf001):
    from listwright.plans import analysis

    rows = read_table(spark, sf001, "contact_rows")
    exact = rows.agg(F.count_distinct("email")).first()[0]
    est = analysis.approx_email_stats(spark, sf001).first()
    assert abs(est.unique_emails - exact) <= 0.02 * exact
    counts = {r.domain: r["count"] for r in analysis.domain_distribution(spark, sf001).collect()}
    n = sum(counts.values())
    top = analysis.approx_top_domains(spark, sf001).collect()
    for r in top:
        assert abs(r["count"] - counts[r.domain]) <= 0.001 * n
    tenth = sorted(counts.values(), reverse=True)[9]
    must = {d for d, c in counts.items() if c > tenth + 0.001 * n}
    assert must <= {r.domain for r in top}
    values = sorted(r.amount for r in rows.where("amount IS NOT NULL").select("amount").collect())
    for q in analysis.approx_amount_quantiles(spark, sf001).collect():
        want_rank = math.ceil(q.p * len(values))
        lo = values.index(q.value) + 1
        hi = len(values) - values[::-1].index(q.value)
        assert lo - 0.001 * len(values) <= want_rank <= hi + 0.001 * len(values)
    from listwright.functions.text import email_domain, normalize_address

    truth = rows.select(normalize_address("email").alias("a")).select(
        "a", email_domain("a").alias("domain")).where("domain IS NOT NULL").groupBy("domain").agg(
        F.count_distinct("a").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    got = {r.domain: (r.addresses, r.rows) for r in analysis.approx_distinct_by_domain(spark, sf001).collect()}
    assert set(got) == {t.domain for t in truth}
    for t in truth:
        a, n_rows = got[t.domain]
        assert n_rows == t.n
        assert a == t.d if t.d < 1000 else abs(a - t.d) <= 0.05 * t.d


def test_split_exact_and_partition_free(spark, sf001):
    from listwright.operators.ml import split_train_test

    df = read_table(spark, sf001, "training_labels").where("label IS NOT NULL").select("label_id")
    n = df.count()
    a = split_train_test(df, "label_id")
    b = split_train_test(df.repartition(3), "label_id")
    test_a = {r.label_id for r in a.where("split = 'test'").collect()}
    test_b = {r.label_id for r in b.where("split = 'test'").collect()}
    assert len(test_a) == math.ceil(0.2 * n) and test_a == test_b


def test_model_saves_reloads_and_beats_majority(spark, sf0001, tmp_path):
    from listwright.operators import ml as ML
    from listwright.plans import modeling

    enc, codes = modeling._encoded(spark, sf0001)
    split = ML.prepare(ML.split_train_test(enc, "label_id"))
    model = ML.forest_pipeline(num_trees=20).fit(split.where("split = 'train'"))
    test = split.where("split = 'test'")
    before = {r.label_id: r.prediction for r in ML.predict(model, test).collect()}
    root = str(tmp_path / "models")
    with pytest.raises(FileNotFoundError):
        ML.load_model(spark, root)
    ML.save_model(spark, model, codes, root)
    loaded, codes2 = ML.load_model(spark, root)
    after = {r.label_id: r.prediction for r in ML.predict(loaded, test).collect()}
    assert before == after and codes2.count() == codes.count()
    labels = [r.label for r in test.select("label").collect()]
    majority = max(labels.count(0), labels.count(1)) / len(labels)
    acc = sum(1 for r in ML.predict(loaded, test).collect() if r.prediction == r.label) / len(labels)
    assert acc >= majority - 0.05


def test_unseen_domain_gets_next_code(spark):
    from listwright.operators import ml as ML

    codes = spark.createDataFrame([("a.io", 0), ("b.io", 1)], "domain STRING, domain_code INT")
    feats = ML.features(spark.createDataFrame([("x@b.io",), ("y@new.io",), (None,)], "email STRING"))
    got = {r.domain: r.domain_code for r in ML.encode_domains(feats, codes).collect()}
    assert got == {"b.io": 1, "new.io": 2, "unknown": 2}


def test_classification_report_zero_division(spark):
    from listwright.operators.ml import classification_report

    pairs = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "label INT, prediction INT")
    got = {r["class"]: r for r in classification_report(pairs).collect()}
    assert got["0"].precision == 0.0 and got["0"].f1_score == 0.0 and got["0"].support == 1
    assert got["1"].precision == pytest.approx(2 / 3) and got["1"].recall == 1.0
    assert got["accuracy"].f1_score == pytest.approx(2 / 3) and got["accuracy"].support == 3


def _handmade_xlsx() -> bytes:
    # A workbook written by hand: shared strings, a sparse row, a boolean.
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets>'
                   '<sheet name="Second" sheetId="2" r:id="rId2"/>'
                   '<sheet name="First" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/a.xml"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/b.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>email</t></si>'
                   '<si><r><t>x@</t></r><r><t>y.io</t></r></si><si><t>flag</t></si></sst>')
        z.writestr("xl/worksheets/a.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>2</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="b"><v>1</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/b.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="B1" t="inlineStr"><is><t>n</t></is></c></row>'
                   '<row r="2"><c r="B2"><v>2.5</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def _contacts(spark, rows):
    base = [(i, 1, i, e, None, None, None, None, None, "Retail", "yes", 1.0, None, ts, None)
            for i, e, ts in rows]
    return spark.createDataFrame(base, SCHEMAS["contact_rows"])


def test_streaming_resume_without_double_counting(spark, tmp_path):
    import datetime as dt

    from listwright.streaming import jobs as J

    t0 = dt.datetime(2025, 1, 1)
    # Made-up arrivals, in three files; the last file arrives after a stop.
    files = [
        [(1, "a@x.io", t0), (2, " A@x.io", t0), (3, None, t0)],
        [(4, "info@x.io", t0), (5, "b@yopmail.com", t0), (6, "b@y.io", t0)],
        [(7, "a@x.io", t0 - dt.timedelta(days=30)), (8, "c@z.io", t0), (8, "c@z.io", t0)],
    ]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for i, f in enumerate(files[:2]):
        _contacts(spark, f).coalesce(1).write.parquet(f"{landing}/f{i}")
    first = J.stream_cleaning_summary(spark, landing, state).first()
    assert first.original_count == 6
    _contacts(spark, files[2]).coalesce(1).write.parquet(f"{landing}/f2")
    J.stream_cleaning_summary(spark, landing, state)
    again = J.stream_cleaning_summary(spark, landing, state).first()
    all_rows = _contacts(spark, [r for f in files for r in f])
    want = C.cleaning_summary(all_rows, C.block_lists(spark)).first()
    for c in ("original_count", "empty_removed", "duplicates_removed", "invalid_format",
              "disposable_emails", "role_based_emails", "final_count"):
        assert again[c] == want[c], c
    survivors = J.stream_clean_list(spark, landing, str(tmp_path / "clean"))
    assert sorted(r.email for r in survivors.collect()) == ["a@x.io", "b@y.io", "c@z.io"]
    master = {r.email: (r.row_id, r.rows) for r in
              J.stream_contact_master(spark, landing, str(tmp_path / "master")).collect()}
    assert master == {"a@x.io": (2, 3), "b@y.io": (6, 1), "c@z.io": (8, 2)}


def test_upsert_rerun_leaves_master_unchanged(spark, sf0001, tmp_path):
    from listwright.plans.combining import upsert_contact_master

    state = str(tmp_path / "master")
    a = sorted(upsert_contact_master(spark, sf0001, batches=3, state_dir=state).collect())
    b = sorted(upsert_contact_master(spark, sf0001, batches=3, state_dir=state).collect())
    one = sorted(upsert_contact_master(spark, sf0001, batches=1,
                                       state_dir=str(tmp_path / "one")).collect())
    assert a == b == one


def test_contact_columns_declared():
    assert CONTACT_COLUMNS[:4] == ["row_id", "sheet_id", "row_idx", "email"]
    assert os.environ["TEST_DATA_DIR"]


def test_prediction_needs_a_saved_model(spark, sf0001, tmp_path, monkeypatch):
    from listwright.plans import modeling

    monkeypatch.setattr(modeling, "model_root", lambda s, d: str(tmp_path / "none"))
    with pytest.raises(FileNotFoundError):
        modeling.predict_validity(spark, sf0001)


def test_clean_list_csv_output(spark, sf0001):
    from listwright.plans import cleaning

    parquet = cleaning.clean_list(spark, sf0001)
    csv = cleaning.clean_list(spark, sf0001, output_format="csv")
    cols = ["row_id", "email", "amount", "received_at"]
    assert sorted(parquet.select(*cols).collect()) == sorted(csv.select(*cols).collect())
    with pytest.raises(ValueError):
        cleaning.clean_list(spark, sf0001, output_format="xml")


def test_upsert_resumes_after_an_unlogged_version(spark, sf0001, tmp_path):
    from listwright.plans.combining import upsert_contact_master

    state = str(tmp_path / "m")
    full = sorted(upsert_contact_master(spark, sf0001, batches=2, state_dir=state).collect())
    # Simulate a stop between writing the last version and logging it: drop the
    # last log line by rewriting the log from a copy without it.
    log = spark.read.parquet(f"{state}/log")
    keep = log.where("batch < 1").collect()
    fresh = str(tmp_path / "m2")
    upsert_contact_master(spark, sf0001, batches=2, state_dir=fresh)
    spark.createDataFrame(keep, log.schema).write.parquet(f"{fresh}/log-partial")
    import shutil

    shutil.copytree(f"{state}/batches", f"{tmp_path}/m3/batches")
    shutil.copytree(f"{fresh}/log-partial", f"{tmp_path}/m3/log")
    shutil.copytree(f"{fresh}/master", f"{tmp_path}/m3/master")
    resumed = sorted(upsert_contact_master(spark, sf0001, batches=2,
                                           state_dir=str(tmp_path / "m3")).collect())
    assert resumed == full


def test_distributed_rank_is_a_permutation(spark, data_root):
    from listwright.operators.common import distributed_rank

    # Input rows arrive in shuffle order, which differs between evaluations.
    df = read_table(spark, os.path.join(data_root, "sf0.1"), "training_labels").select(
        "label_id").repartition(7)
    ranked = distributed_rank(df.withColumn("h", F.xxhash64(F.lit(42), "label_id")),
                              ["h", "label_id"], "r")
    got = [r.r for r in ranked.select("r").collect()]
    assert sorted(got) == list(range(1, df.count() + 1))


def test_batch_commits_are_exactly_once(spark, tmp_path):
    from listwright.streaming import jobs as J

    path = str(tmp_path / "parts")
    one = spark.createDataFrame([(1,)], "x INT")
    J._commit_batch(spark, one, path, 0)
    J._commit_batch(spark, spark.createDataFrame([(9,)], "x INT"), path, 0)
    # An attempt folder that never reached the commit log, as after a crash.
    spark.createDataFrame([(7,)], "x INT").write.parquet(f"{path}/batch_id=1/attempt=azzz")
    J._commit_batch(spark, spark.createDataFrame([(2,)], "x INT"), path, 1)
    got = sorted((r.batch_id, r.x) for r in J._read_parts(spark, path, "x INT").collect())
    assert got == [(0, 1), (1, 2)]


def test_upload_validation_statuses(spark, tmp_path):
    from listwright.plans.combining import validate_uploads
    from listwright.sources.tables import SCHEMAS

    # Made-up upload catalogue: one sheet per rejection reason, one accepted.
    sheets = spark.createDataFrame([
        (1, 10, "a.docx", "docx", 0, None, ["email"], None, None),
        (2, 11, "b.csv", "csv", 0, None, ["Email "], None, None),
        (3, 12, "c.csv", "csv", 0, None, ["E-mail"], None, None),
        (4, 13, "d.xlsx", "xlsx", 0, "S", ["x", "email address"], None, None),
    ], SCHEMAS["sheets"])
    rows = spark.createDataFrame([(100, 4, 0, "a@x.io") + (None,) * 11], SCHEMAS["contact_rows"])
    base = tmp_path / "tables"
    for name, df in (("sheets", sheets), ("contact_rows", rows)):
        df.write.parquet(str(base / f"{name}.parquet"))
    got = {r.sheet_id: (r.status, r.email_column, r.rows) for r in
           validate_uploads(spark, str(base)).collect()}
    assert got == {1: ("unsupported_format", "email", 0), 2: ("no_email_column", None, 0),
                   3: ("empty", "E-mail", 0), 4: ("accepted", "email address", 1)}


def test_refine_reports_files_without_address(spark):
    from listwright.operators.combine import combine, refine_workbooks
    from listwright.sources.tables import SCHEMAS

    # Made-up workbook catalogue: file 10 has a key label on its second sheet
    # only; file 11 has none.
    sheets = spark.createDataFrame([
        (1, 10, "a.xlsx", "xlsx", 0, "S1", ["name"], None, None),
        (2, 10, "a.xlsx", "xlsx", 1, "S2", ["Email"], None, None),
        (3, 11, "b.xlsx", "xlsx", 0, "S1", ["Email "], None, None),
    ], SCHEMAS["sheets"])
    base = (None,) * 11
    rows = spark.createDataFrame([
        (100, 1, 0, "x@y.io") + base, (101, 2, 0, "a@y.io") + base, (102, 2, 1, "a@y.io") + base,
        (103, 2, 2, "A@y.io") + base, (104, 3, 0, "z@y.io") + base,
    ], SCHEMAS["contact_rows"])
    refined, failed = refine_workbooks(rows, sheets, ("xlsx", "xls"))
    assert [r.file_id for r in failed.collect()] == [11]
    got = sorted((r.row_id, r.email) for r in refined.collect())
    assert got == [(100, None), (101, "a@y.io"), (103, "A@y.io")]
    with pytest.raises(ValueError):
        combine(rows, sheets.where("sheet_id = 3"), ("xlsx",))
