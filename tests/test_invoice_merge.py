"""An incremental invoice merge matches a full relabelling without rewriting stored renewals.

All invoice lines in this module are synthetic test data.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.billing import storage
from ledgerflow.schemas import INVOICE
from ledgerflow.sources.store import TableStore
from tests.support import assert_same_rows, frame, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def line(relid, month, invoiceid=1, userid=1, description="a.test"):
    duedate = month and dt.date(2020, month, 1)
    return (invoiceid, userid, "Domain", relid, description, Decimal(5), duedate)


def build(store, lines):
    with store.commit() as commit:
        storage.replace_invoices(commit, frame(store.spark, lines, INVOICE.schema))


def merge_lines(store, lines):
    with store.commit() as commit:
        incoming_df = frame(store.spark, lines, INVOICE.schema)
        return collect_tuples(storage.merge_invoice_lines(commit, incoming_df))


def assert_fully_labelled(store, lines):
    expected_df = storage.add_invoice_label(frame(store.spark, lines, INVOICE.schema))
    assert_same_rows(storage.read_invoices(store), expected_df)


def test_stored_renewals_are_counted_but_not_relabelled(store, monkeypatch):
    build(store, [line(7, month) for month in range(2, 12)])
    label_purchases = storage.label_purchases
    relabelled_counts = []

    def spy_label_purchases(lines, **kwargs):
        relabelled_counts.append(lines.count())
        return label_purchases(lines, **kwargs)

    monkeypatch.setattr(storage, "label_purchases", spy_label_purchases)
    assert merge_lines(store, [line(7, 1)]) == [
        (1, 7, 10, 1, dt.date(2020, 1, 1), 1, "backdated")
    ]
    assert relabelled_counts == [2]


def test_duplicate_first_purchases_do_not_trigger_rewrite(store):
    build(
        store, [line(relid, month) for relid in range(40) for month in (1, 1, 1, 2, 3)]
    )
    folders_before = set(store.snapshot().folders(INVOICE.name))
    merge_lines(store, [line(relid, 12) for relid in range(40)])
    assert folders_before < set(store.snapshot().folders(INVOICE.name))


def test_renewals_are_stored_separately_for_file_skipping(store):
    lines = [
        line(7, 1),
        line(7, 2),
        line(7, 3, description=None),
        line(7, 4, invoiceid=None),
    ]
    build(store, [*lines, line(None, 1), line(7, 1, userid=None)])
    merge_lines(store, [line(7, 5), line(7, 6, description=None)])
    stored_df = storage.read_invoices(store).select(
        F.input_file_name(), "purchase_type"
    )
    renewal_files = {
        path for path, label in collect_tuples(stored_df) if label == "renew"
    }
    assert {
        label for path, label in collect_tuples(stored_df) if path in renewal_files
    } == {"renew"}


def test_merge_handles_unlabelled_lines_in_renewal_partition(spark, store):
    existing = [line(7, 2, description=None), line(7, 4), line(8, 2), line(8, 4)]
    incoming = [line(7, 3), line(8, 1)]
    labelled_df = storage.add_invoice_label(frame(spark, existing, INVOICE.schema))
    with store.commit() as commit:
        commit.replace(
            INVOICE.name, labelled_df, "duedate", "if(purchase_type = 'new', 1, 0)", 3
        )
    merge_lines(store, incoming)
    assert_fully_labelled(store, existing + incoming)


def test_merge_handles_incomplete_and_duplicate_lines(store, either_size):
    existing = [
        line(1, 2, description=None),
        line(1, 3),
        line(2, 2, invoiceid=None),
        line(2, 3),
    ]
    existing += [
        line(3, 2),
        line(3, 2),
        line(3, 4, description=None),
        line(4, None),
        line(4, None),
    ]
    existing += [
        line(5, 2),
        line(5, 3, description=None),
        line(None, 2),
        line(1, 1, userid=None),
    ]
    incoming = [
        line(1, 2),
        line(2, 1),
        line(3, 2),
        line(4, 6, description=""),
        line(None, 1),
    ]
    incoming += [line(6, None), line(6, None)]
    build(store, existing)
    expected_effects = [
        (1, 1, 2, 1, dt.date(2020, 2, 1), 1, "renewed"),
        (1, 2, 2, 1, dt.date(2020, 1, 1), 1, "backdated"),
        (1, 3, 3, 1, dt.date(2020, 2, 1), 1, "renewed"),
        (1, 4, 2, 1, dt.date(2020, 6, 1), 1, "backdated"),
        (1, 6, 0, 2, None, 1, "new_product"),
    ]
    assert_same_rows(merge_lines(store, incoming), expected_effects)
    assert merge_lines(store, []) == []
    assert_fully_labelled(store, existing + incoming)


def test_merge_handles_hot_keys_in_target_or_source(store, as_if_large):
    existing = [line(1, 2), line(2, 2), line(3, 2)]
    existing += [line(relid, 3, description=None) for relid in (1, 3, None)] * 20
    incoming = [line(1, 1), *[line(2, 1)] * 20]
    build(store, existing)
    assert sorted(row[1:4] for row in merge_lines(store, incoming)) == [
        (1, 21, 1),
        (2, 1, 20),
    ]
    assert_fully_labelled(store, existing + incoming)


def test_merge_into_unpartitioned_unlabelled_table_preserves_renewals(spark, store):
    lines = [line(7, 3), line(7, 4), line(8, 3), line(8, 4)]
    store.publish(INVOICE.name, frame(spark, lines, INVOICE.schema))
    for incoming in ([line(7, 5), line(8, 5)], [line(7, 1)]):
        merge_lines(store, incoming)
        lines += incoming
        assert_fully_labelled(store, lines)
