"""Merged people against union-find, misspelled domains against all pairs, and the streamed
list memberships. All rows are made up for the tests or come from the test tables."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from listwright.functions import rules
from listwright.functions.text import digits_only, normalize_address
from listwright.operators import clean as C
from listwright.operators.people import LATEST
from listwright.operators.typos import one_error_apart, suggest_domains
from listwright.plans import linking
from listwright.plans.cleaning import correct_domain_typos
from listwright.session import new_run_dir
from listwright.sources.tables import Tables
from listwright.streaming.jobs import stream_list_memberships


@pytest.fixture(params=["small", "odd"])
def tables(request, data_root, sf001):
    if request.param == "small":
        return sf001
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    return odd


def test_people_equal_union_find(spark, tables):
    t = Tables(spark, tables)
    role = {r.value for r in C.block_lists(spark, t.block_rules).where("kind = 'role'").collect()}
    rows = {r.row_id: r for r in t.contact_rows.select(
        "row_id", normalize_address("email").alias("a"), normalize_address("alt_email").alias("b"),
        digits_only("phone").alias("phone"), *LATEST).collect()}
    pattern = re.compile(rules.EMAIL_PATTERN[:-1], re.ASCII)
    keys = {}
    for i, r in rows.items():
        keys[i] = {x for x in (r.a, r.b) if x and pattern.fullmatch(x) and x.split("@")[0] not in role
                   and x != "unknown@placeholder.example"}
        keys[i] |= {r.phone} if r.phone and len(r.phone) >= 7 and r.phone != "0000000000" else set()
    parent = {i: i for i in rows}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    holder = {}
    for i in sorted(rows):
        for key in keys[i]:
            a, b = sorted((find(i), find(holder.setdefault(key, i))))
            parent[b] = a
    people = defaultdict(list)
    for i in sorted(rows):
        people[find(i)].append(i)

    def latest(ids, name):
        return next((rows[i][name] for i in reversed(ids) if (rows[i][name] or "").strip()), None)

    expected = set()
    for person, ids in people.items():
        found = sorted(set().union(*(keys[i] for i in ids)))
        expected.add((person, len(ids), tuple(x for x in found if "@" in x), tuple(x for x in found if "@" not in x),
                      *(latest(ids, name) for name in LATEST)))
    got = linking.merge_people(spark, tables).collect()
    assert {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in got} == expected


def _one_error(a, b):
    if len(a) == len(b):
        other = [i for i in range(len(a)) if a[i] != b[i]]
        return len(other) == 1 or len(other) == 2 and other[1] == other[0] + 1 and (
            a[other[0]] + a[other[1]] == b[other[1]] + b[other[0]])
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_one_error_apart(spark):
    names = ["abc", "acb", "abcd", "ab", "xbc", "axc", "abbc", "cab", "bac", "aabc", "é.de", "ée.d", "a", "b", "abcde"]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    got = {tuple(r) for r in one_error_apart(frame, frame).collect()}
    assert got == {(a, b) for a in names for b in names if a != b and _one_error(a, b)}


def test_suggested_domains(spark, tables):
    t = Tables(spark, tables)
    live = {r[0] for r in C.mx_domains(t.dns_records).collect()}
    n = Counter(r.a.split("@")[1] for r in t.contact_rows.select(normalize_address("email").alias("a")).collect()
                if r.a and "@" in r.a and r.a.split("@")[1])
    known = [d for d in n if d in live]
    expected = {}
    for d in n:
        near = [] if d in live else [x for x in known if abs(len(x) - len(d)) < 2 and _one_error(d, x)]
        if near:
            best = min(near, key=lambda x: (-n[x], x))
            expected[d] = (n[d], best, n[best])
    got = correct_domain_typos(spark, tables)
    assert {r.domain: tuple(r)[1:] for r in got.collect()} == expected
    corrected = spark.read.parquet(_newest(spark, "correct_domain_typos") + "/corrected")
    assert corrected.count() == sum(x[0] for x in expected.values())
    assert all(r.corrected_email.split("@")[1] in live for r in corrected.collect())
    none = spark.createDataFrame([], "domain string, contacts long")
    assert suggest_domains(none, C.mx_domains(t.dns_records)).isEmpty()


def _newest(spark, job):
    top = os.path.dirname(new_run_dir(spark, job)).removeprefix("file:")
    return max((os.path.join(top, x) for x in os.listdir(top)), key=os.path.getmtime)


def test_memberships_do_not_depend_on_batches_or_restarts(spark, sf001):
    members = Tables(spark, sf001).list_members
    landing, state = new_run_dir(spark, "test-landing"), new_run_dir(spark, "test-state")
    members.where("member_id % 3 = 1").repartition(2).write.parquet(landing)
    stream_list_memberships(spark, landing, state)
    members.where("member_id % 3 <> 1").repartition(2).write.mode("append").parquet(landing)
    got = stream_list_memberships(spark, landing, state)
    address = normalize_address("email")
    want = members.where(address != "").groupBy(address.alias("email")).agg(
        F.array_sort(F.collect_set("list_name")), F.count("*"), F.min("added_at"), F.max("added_at"))
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert stream_list_memberships(spark, landing, state).exceptAll(want).isEmpty()
