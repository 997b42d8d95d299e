"""Tests for reading CSV files and parsing records. The malformed records are synthetic."""

import datetime as dt
import gzip
import random
from decimal import Decimal

import pytest

from ledgerflow.plans import billing, deliveries, rates
from ledgerflow.plans.catalog import get_expected_sql, discover_jobs
from ledgerflow.schemas import INVOICE
from ledgerflow.sources import csv
from ledgerflow.sources.store import TableStore
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    frame,
    run_sql,
    settings,
    collect_tuples,
    write_tables,
)


def csv_line(row):
    def format_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else str(value)
        )

    return ",".join("" if value is None else format_field(value) for value in row)


def write_csv(path, rows, *extra_lines):
    path.write_bytes(
        "\r\n".join(["header", *map(csv_line, rows), *extra_lines]).encode()
    )


def read_records(spark, path):
    records = csv.read_csv_records(spark, [str(path)])
    return collect_tuples(
        records.orderBy("record_no").select("record_no", "record_text")
    )


def test_parses_valid_records_and_reports_rejection_reasons(spark):
    valid_record = ' 1 ,"2","",,"a,""b""\n\\", 1.005 , 1/2/2019 3:04 , x '
    expected_reasons = {
        valid_record: None,
        '1,2,a"b,3,d,1,,': "malformed",
        '1,2,"a" ,3,d,1,,': "malformed",
        '1,2,a,3,d,1,,"open': "malformed",
        "1,2,a,3,d,1,": "field_count",
        "1,2,a,3,d,1,,,": "field_count",
        "": "field_count",
        '"",2,a,3,d,1,,': "unreadable:invoiceid",
        "1,2,a,3.0,d,1,,": "unreadable:relid",
        "1,2,a,3,d,999999999999999.995,,": "unreadable:amount",
        "1,2,a,3,d,1,2019-02-01,": "unreadable:duedate",
        '1,2,a,3,"' + 'x""' * 100_000 + '",1,,': None,
    }
    df = frame(spark, [(text,) for text in expected_reasons], "record_text string")
    parsed = {row[0]: row[1:] for row in collect_tuples(csv.parse_records(df, INVOICE))}
    assert {text: row[-1] for text, row in parsed.items()} == expected_reasons
    expected_values = (
        1,
        2,
        "",
        None,
        'a,"b"\n\\',
        Decimal("1.01"),
        dt.date(2019, 2, 1),
        " x ",
    )
    assert parsed[valid_record][:-1] == expected_values


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_file_splits(spark, tmp_path, line_end):
    rng = random.Random(4)
    texts = ["plain", 'say "hi"', "two\nlines", "a\r\n\r\nb", '"\n"', "long\n" * 90]
    records = ['odd"header'] + [
        csv_line([n, *rng.choices(texts, k=2)]) for n in range(60)
    ]
    (path := tmp_path / "split.csv").write_bytes(
        (line_end.join(records) + line_end).encode()
    )
    start_lines = [
        1 + sum(text.count("\n") + 1 for text in records[:n])
        for n in range(len(records))
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert read_records(spark, path) == list(zip(start_lines, records))


def test_reads_compressed_files(spark, tmp_path):
    (path := tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'h\n1,"a\nb"\n2,c\n')
    )
    assert read_records(spark, path) == [(1, "h"), (2, '1,"a\nb"'), (4, "2,c")]


@pytest.mark.parametrize(
    "faulty", ['1,2,"open', '1,2,a,3,5" disk,1,,', '1,2,"a"b",3,d,1,,']
)
def test_quarantines_only_line_with_unbalanced_quote(spark, tmp_path, faulty):
    (tmp_path / "invoice.csv").write_text(f"h\n{faulty}\n" + "1,2,a,3,d,1,,\n" * 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        loaded_df = billing.invoice_table_build(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert loaded_df.count() == 100
    quarantine_df = TableStore(spark, tmp_path / "out").read("invoice_quarantine")
    assert collect_tuples(quarantine_df["record_no", "record_text", "reason"]) == [
        (2, faulty, "malformed")
    ]


def test_multiline_records_have_no_line_limit(spark, tmp_path):
    record = '1,"' + "line\n" * 10_001 + '"'
    (path := tmp_path / "long.csv").write_text(f"h\n{record}\n2,b\n")
    assert read_records(spark, path) == [(1, "h"), (2, record), (10_004, "2,b")]


def test_random_quoting_matches_sequential_parser(spark, tmp_path):
    text = "".join(random.Random(2).choices('""",,a\n', k=3000)) + '\nx",x"'
    expected = [(1, "h")]
    state = "field start"
    start = 0
    for offset, character in enumerate(text + "\n"):
        if state == "quoted":
            state = "after quote" if character == '"' else state
        elif character == '"' and state != "plain":
            state = "quoted"
        else:
            state = "field start" if character in ",\n" else "plain"
            if character == "\n":
                expected.append((2 + text.count("\n", 0, start), text[start:offset]))
                start = offset + 1
    (path := tmp_path / "random.csv").write_text(f"h\n{text}")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert read_records(spark, path) == expected


def test_billing_jobs_match_sql_with_csv_input(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    for name in ("domain", "hosting", "invoice"):
        write_csv(tmp_path / f"{name}.csv", tables[f"stg_{name}"], "too,short")
    for job in (billing.invoice_table_build, billing.billing_report_run):
        result = job(spark, str(tmp_path), str(tmp_path / "out"))
        assert_matches_sql(result, awkward_dir, get_expected_sql(job))
    quarantine_df = TableStore(spark, tmp_path / "out").read("hosting_quarantine")
    assert collect_tuples(
        quarantine_df.filter("reason = 'field_count'")[["record_text"]]
    ) == [("too,short",)]


def test_rate_job_matches_sql_with_csv_input(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    write_tables(tmp_path, {"external_quotes": tables["external_quotes"]})
    for name in ("currency_d", "currency_conversion_f"):
        write_csv(tmp_path / f"{name}.csv", tables[name], "too,short")
    result = rates.rate_table_build(spark, str(tmp_path))
    assert_matches_sql(result, awkward_dir, get_expected_sql(rates.rate_table_build))


def write_delivery(base_dir, name, *records):
    (path := base_dir / "deliveries" / name).parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{record}\n" for record in records).encode())


@pytest.mark.parametrize("job", discover_jobs(deliveries).values())
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_delivery_jobs_match_sql_with_csv_input(spark, request, tables, tmp_path, job):
    input_dir = request.getfixturevalue(tables)
    files_sql = "SELECT file_kind, file_id, list(record_text ORDER BY record_no) FROM csv_records"
    for file_kind, file_id, records in collect_tuples(
        run_sql(input_dir, f"{files_sql} GROUP BY ALL")
    ):
        write_delivery(tmp_path, f"{file_kind}/{file_id}.csv", *records)
    result = job(spark, [str(tmp_path), input_dir])
    sql = get_expected_sql(job)
    if job is deliveries.csv_delivery_check:
        # Records read from files are numbered by line, so record numbers are not comparable.
        result = result.drop("first_bad_record_no")
        sql = f"SELECT * EXCLUDE (first_bad_record_no) FROM ({sql})"
    assert_matches_sql(result, input_dir, sql)


def test_every_delivered_file_is_loaded_or_rejected(spark, tmp_path):
    write_tables(tmp_path, {"stg_invoice": []})
    invalid_names = [
        "2021-03-01.csv",
        "2021-03-02.csv",
        "march.csv",
        "old/5.csv",
        "9" * 30 + ".csv",
    ]
    for name in [*invalid_names, "7.csv", "007.csv", "8.csv"]:
        write_delivery(tmp_path, f"invoice/{name}", "header", "1,2,a,3,d,1,,")
    write_delivery(tmp_path, "invoice/notes.txt", "header")
    store = TableStore(spark, tmp_path / "out")
    for _ in range(2):
        deliveries.invoice_delivery_merge(spark, str(tmp_path), store.root)
        assert store.read("invoice").count() == 1
        assert dict(
            collect_tuples(store.read("rejected_invoice_files")["file_name", "reason"])
        ) == {
            **dict.fromkeys([*invalid_names, "notes.txt"], "bad_file_name"),
            **dict.fromkeys(["7.csv", "007.csv"], "repeated_file_number"),
        }


def test_currency_job_matches_sql_with_csv_input(spark, awkward_dir, tmp_path):
    write_csv(
        tmp_path / "currency_d.csv", generate_edge_case_tables(seed=1)["currency_d"]
    )
    result = rates.currency_table_build(spark, [str(tmp_path), awkward_dir])
    assert_matches_sql(
        result, awkward_dir, get_expected_sql(rates.currency_table_build)
    )
