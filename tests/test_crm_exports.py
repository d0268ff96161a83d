"""CRM export files and large sheets, against Python's own csv reader. The files'
damage is made up for the tests."""

import csv
import io
import random

from quotaflow.sources.crm_exports import HEADERS, checked_exports, export_rows
from quotaflow.sources.delimited import fields, read_records
from quotaflow.sources.tables import Tables


def plain_rows(body: str) -> dict[int, dict]:
    rows = [r for r in csv.reader(io.StringIO(body.removeprefix("﻿"), newline=""), delimiter=";") if r]
    names = rows[0]
    return {i: {c: (r[names.index(h)] if names.index(h) < len(r) else "") or None for c, h in HEADERS.items()}
            for i, r in enumerate(rows[1:], 1) if len(r) <= len(names)}


def test_export_files_read_like_plain_csv(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        files = Tables(spark, folder).crm_export_files
        got = {(r.file_no, r.record_no): {c: r[c] for c in HEADERS} for r in checked_exports(files).where("reason is null").collect()}
        want = {}
        for f in files.collect():
            if all(h in f.body for h in HEADERS.values()):
                want |= {(f.file_no, k): v for k, v in plain_rows(f.body).items()}
        assert got == want and want


def test_damaged_exports_are_set_aside(spark):
    head = ";".join(HEADERS.values())
    bodies = {
        1: f'﻿more;{head}\r\nx;F1;"a;b\r\n""c""";UN AU;;"";d;e\r\n\r\nx;F2\r\n;F3;1;2;3;4;5;6;7\r\n;F4;" ";;;;;"z"',
        2: f'{head}\nF1;"open;;;;;\nF2;;;;;;\n', 3: head.replace("Etapa", "etapa") + "\nF1;;;;;;\n", 4: head, 5: "", 6: None,
        7: f'"Factura #"{head[9:]}\nF9;in "quotes" here;;;;;\n',
    }
    df = spark.createDataFrame(list(bodies.items()), "file_no long, body string")
    rows = {(r.file_no, r.record_no): r for r in checked_exports(df).collect()}
    assert {k: r.reason for k, r in rows.items()} == {
        (1, 1): None, (1, 2): None, (1, 3): "too_many_fields", (1, 4): None, (2, None): "open_quote", (3, None): "missing_column",
        (5, None): "missing_column", (6, None): "missing_column", (7, 1): None}
    first = rows[1, 1]
    assert (first.crm_invoice_no, first.title, first.owner1, first.owner2, first.stage) == ("F1", 'a;b\r\n"c"', None, None, "e")
    assert (rows[1, 2].title, rows[1, 4].title, rows[1, 4].stage, rows[7, 1].title) == (None, " ", "z", 'in "quotes" here')
    snapshot = export_rows(checked_exports(df).where("reason is null"))
    assert snapshot.select("src_ord").distinct().count() == 4


def test_large_files_are_cut_at_record_borders(spark, tmp_path):
    rng = random.Random(3)
    values = ["a", "", "b c", 'say "hi"', "x,y", "two\nlines", "\n\n", "é", "w" * 50]
    want = {}
    for name in ("one.csv", "two.csv"):
        rows = [[str(i), rng.choice(values), rng.choice(values)] for i in range(1, 3000)]
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file, lineterminator="\r\n" if name == "one.csv" else "\n").writerows(rows)
        want[name] = rows
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "8k")  # so that quoted fields lie across blocks
    try:
        read = read_records(spark, str(tmp_path))
        rows = read.select("file", "record_no", fields(read["record"], ",").alias("values")).collect()
    finally:
        spark.conf.set(key, before)
    got = {}
    for r in sorted(rows, key=lambda r: r.record_no):
        got.setdefault(r.file.rsplit("/", 1)[1], []).append(r["values"])
    assert got == want
