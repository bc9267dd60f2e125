"""Jobs on whole lists hold and rewrite no more of them than they need."""

import gc
import weakref

from listwright.operators import common
from listwright.plans import cleaning


def test_only_rows_without_a_usable_address_are_joined(spark, sf0001, monkeypatch):
    joined = []

    def record(df, job):
        table = common.write_out(df, job)
        if {"_other", "notes"} <= set(table.columns):
            joined.append(table.where("_email is not null").count())
        return table

    monkeypatch.setattr(cleaning, "write_out", record)
    assert not cleaning.recover_addresses(spark, sf0001).isEmpty()
    assert joined == [0]
