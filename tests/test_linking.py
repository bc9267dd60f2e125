"""Linking writes each row a few times at most, however long its chains are."""

import random

import pytest

from listwright.operators import common, link, people
from listwright.operators.clean import block_lists


@pytest.fixture
def written(monkeypatch):
    """The tables written out on the way, as (columns, rows)."""
    found = []

    def record(df, job):
        table = common.write_out(df, job)
        found.append((table.columns, table.count()))
        return table

    for module in (link, people):
        monkeypatch.setattr(module, "write_out", record)
    return found


def test_long_chains_merge_without_rewriting_the_rows(spark, written):
    # Made-up people: each row's second address is the next row's first one.
    n, ids = 400, list(range(1000, 1400))
    random.Random(5).shuffle(ids)
    rows = [(r, f"p{i}@x.io", f"p{i + 1}@x.io", None, f"name {r}", None, None, None) for i, r in enumerate(ids)]
    rows += [rows[3], (7, None, None, None, None, "last", None, None)]
    contacts = spark.createDataFrame(rows, "row_id long, email string, alt_email string, phone string, "
                                           "first_name string, last_name string, company string, industry string")
    merged = {r.person: r for r in people.merge_people(contacts, block_lists(spark)).collect()}
    assert set(merged) == {7, 1000}
    assert (merged[1000].rows, len(merged[1000].emails), merged[1000].first_name) == (n, n + 1, "name 1399")
    assert (merged[7].rows, merged[7].emails, merged[7].last_name) == (1, [], "last")
    assert not any("first_name" in columns for columns, _ in written)


def test_rounds_read_only_the_links_that_remain(spark, written):
    n, ids = 3000, list(range(3000))
    random.Random(7).shuffle(ids)
    pairs = [(a, b) for a, b in zip(ids, ids[1:]) if a != 17]
    cut = ids.index(17)
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src long, dst long")
    found = dict(link.connected_components(spark.range(n + 1), edges).collect())
    ends = {i: min(part) for part in (ids[:cut + 1], ids[cut + 1:]) for i in part}
    assert found == ends | {n: n}
    assert sum(rows for _, rows in written) < 10 * n
