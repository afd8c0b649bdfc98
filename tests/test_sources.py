"""Sources and sinks round-trip values and types."""

from __future__ import annotations

import json
from decimal import Decimal

from ledgerline.plans import intake
from ledgerline.plans.results import export_json_lines
from ledgerline.schemas import PRODUCTS
from ledgerline.sources.tables import read_csv


def test_csv_with_doubled_quotes(spark, scratch):
    path = f"{scratch}/dict.csv"
    with open(path, "w") as fh:
        fh.write('Table,Field,Description\n')
        fh.write('deals,close_date,"When the deal was ""won"" or lost, if closed"\n')
        fh.write('deals,account,\n')
    rows = read_csv(spark, path).collect()
    assert rows[0].Description == 'When the deal was "won" or lost, if closed'
    assert rows[1].Description is None


def test_csv_declared_schema_keeps_decimals(spark, scratch):
    path = f"{scratch}/products.csv"
    with open(path, "w") as fh:
        fh.write("product,series,sales_price\nGTX Basic,GTX,550\nMG Special,,55.5\n")
    rows = read_csv(spark, path, schema=PRODUCTS).collect()
    assert [tuple(r) for r in rows] == [("GTX Basic", "GTX", Decimal("550.00")), ("MG Special", None, Decimal("55.50"))]


def test_csv_inferred_dates(spark, scratch):
    path = f"{scratch}/deals.csv"
    with open(path, "w") as fh:
        fh.write("opportunity_id,engage_date,close_value\nA,2017-01-02,10\nB,,\n")
    rows = read_csv(spark, path, date_cols=("engage_date",)).collect()
    assert str(rows[0].engage_date) == "2017-01-02" and rows[1].engage_date is None


def test_json_lines_export(spark, sf0001, scratch):
    from ledgerline.sources.tables import read_table

    results = intake.triage_batch(read_table(spark, sf0001, "intake_raw"))
    back = export_json_lines(results, f"{scratch}/out")
    assert back.count() == results.count()
    lines = [json.loads(l) for l in spark.read.text(f"{scratch}/out").toPandas()["value"]]
    assert all(set(o) == {"row_number", "output"} for o in lines)
    assert all(set(o["output"]) == {"client_name", "recommended_instruments", "rationale", "urgency_flag"}
               for o in lines)


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from ledgerline.cli import job_names, main

    assert "kpi_monthly_win_rate" in job_names()
    assert main(["kpi_monthly_win_rate", sf0001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_sheet_export_numbers_rows_per_file(spark, scratch):
    from ledgerline.sources.tables import read_sheet_export

    # Two exported sheets with invented client rows.
    for name, rows in {"a.csv": ["Ann,45", "Bo,\"3,2\"", "Cy,70"], "b.csv": ["Di,30"]}.items():
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write("name,age\n" + "\n".join(rows) + "\n")
    got = sorted((r.name, r.row_number, r.age) for r in read_sheet_export(spark, scratch, ["name", "age"]).collect())
    assert got == [("Ann", 2, "45"), ("Bo", 3, "3,2"), ("Cy", 4, "70"), ("Di", 2, "30")]


def test_parts_of_a_sheet_are_numbered_through(spark, scratch):
    from ledgerline.sources.tables import read_sheet_export

    # Invented rows in parts of uneven size, one of them empty.
    sizes = [3, 0, 400, 1, 90]
    names = [f"client {i}" for i in range(sum(sizes))]
    left = iter(names)
    for part, size in enumerate(sizes):
        with open(f"{scratch}/part-{part:05d}.csv", "w") as fh:
            fh.write("name,age\n" + "".join(f"{next(left)},{i}\n" for i in range(size)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        # Small splits, so that one file is read by several tasks.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        for multi_line in (True, False):
            rows = read_sheet_export(spark, scratch, ["name", "age"], one_sheet=True, multi_line=multi_line).collect()
            assert [r.name for r in sorted(rows, key=lambda r: r.row_number)] == names
            assert sorted(r.row_number for r in rows) == list(range(2, len(names) + 2))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
