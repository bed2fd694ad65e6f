"""CSV exports: fields by header name, broken records in quarantine, text kept unchanged."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from tessera.jobs import houses, loads
from tessera.sources.csv_export import DIALECT, read_csv_export
from tessera.sources.readers import read_table
from tessera.sources.schemas import SCHEMAS

HOUSE_COLUMNS = SCHEMAS["houses"].names


def csv_file(*lines: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    Path(folder, "export.csv").write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return folder


def sale(**fields) -> dict[str, str]:
    """A made-up sale as CSV fields; all that is not given is 1."""
    return {**dict.fromkeys(HOUSE_COLUMNS, "1"), "date": "20210502T000000", "price": "250000.5", **fields}


def test_house_fields_follow_the_header_and_broken_records_are_kept_apart(spark):
    header = list(reversed(HOUSE_COLUMNS))
    good = [sale(id="1"), sale(id="1"), sale(id="2", bedrooms="", lat="47.5112", price="1.2E7")]
    bad = {
        "unparsable date": [sale(date="20210502"), sale(date=""), sale(date="20211302T000000"), sale(date="20210502T120000")],
        "missing price": [sale(price="")],
        "price not above 0": [sale(price="0"), sale(price="-5.0")],
        "price is not a number": [sale(price="x"), sale(price="NaN"), sale(price="1d")],
        "bedrooms is not a number": [sale(bedrooms="2.5"), sale(bedrooms="99999999999999999999")],
    }
    lines = [",".join(row[c] for c in header) for row in good]
    want = {",".join(row[c] for c in header): reason for reason, rows in bad.items() for row in rows}
    want |= {lines[0] + ",9": "wrong number of fields", "1,2": "wrong number of fields"}
    got = loads.houses_csv_ingest(spark, csv_file(",".join(header), *lines, *want), database="csv_houses")
    assert got.columns == ["id", "sale_date", *[c for c in HOUSE_COLUMNS if c not in ("id", "date")]]
    rows = {r.id: r for r in got.collect()}
    assert got.count() == 2 and str(rows[1].sale_date) == "2021-05-02" and rows[1].price == 250000.5
    assert rows[2].bedrooms is None and rows[2].lat == 47.5112 and rows[2].price == 12_000_000.0
    quarantine = spark.table("csv_houses.house_csv_quarantine").collect()
    assert {r.record: r.reason for r in quarantine} == want and len(quarantine) == len(want)


def test_an_export_without_a_column_is_refused(spark):
    with pytest.raises(ValueError, match="price"):
        read_csv_export(spark, csv_file(",".join(c for c in HOUSE_COLUMNS if c != "price")), SCHEMAS["houses"])


def test_subscriber_text_comes_back_unchanged(spark):
    names = SCHEMAS["subscribers"].names
    # Made-up values that CSV has to quote, and total charges of every kind.
    odd = ['a,b', 'say "yes"', "two\nlines", "\r\nx", " padded ", "back\\slash", '"', "", "ä "]
    totals = {" ": 30.0, "": 30.0, "0": 30.0, " 12.5": 12.5, "n/a": None, "7.25\u0085": None, "1.5 ": None, "3.00": 3.0, "\t4": 4.0}
    rows = []
    for i, (text, total) in enumerate(zip(odd, totals)):
        row = dict.fromkeys(names, text) | {"customerID": f"c{i}", "SeniorCitizen": 0, "tenure": 3, "MonthlyCharges": 10.0, "TotalCharges": total}
        rows.append(tuple(row[n] for n in names))
    older = dict(zip(names, rows[0])) | {"tenure": 2, "gender": "older"}
    frame = spark.createDataFrame([*rows, rows[1], tuple(older[n] for n in names)], SCHEMAS["subscribers"])
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/subscribers"
    frame.write.options(**DIALECT).csv(folder)
    got = loads.subscribers_csv_ingest(spark, folder, database="csv_subscribers")
    assert got.columns == names
    found = {r.customerID: r for r in got.collect()}
    assert len(found) == got.count() == len(rows)
    for row in rows:
        want = dict(zip(names, row))
        assert found[want["customerID"]].asDict() == want | {"TotalCharges": totals[want["TotalCharges"]]}
    assert spark.table("csv_subscribers.csv_quarantine").count() == 0


def test_subscriber_records_that_do_not_fit_are_quarantined(spark):
    names = SCHEMAS["subscribers"].names
    fields = dict.fromkeys(names, "No") | {"customerID": "c1", "SeniorCitizen": "0", "tenure": "3", "MonthlyCharges": "9.5"}
    line = ",".join(fields.values())
    broken = {line.replace("9.5", "cheap"): "MonthlyCharges is not a number", f'{line},"a\nb"': "wrong number of fields"}
    got = loads.subscribers_csv_ingest(spark, csv_file(",".join(names), line, *broken), database="csv_broken")
    assert [r.customerID for r in got.collect()] == ["c1"]
    assert {r.record: r.reason for r in spark.table("csv_broken.csv_quarantine").collect()} == broken


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_a_table_comes_back_from_csv(spark, folder, request):
    base = request.getfixturevalue(folder)
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/houses"
    read_table(spark, base, "houses").write.options(**DIALECT).csv(path)
    loaded = loads.houses_csv_ingest(spark, path, database="csv_round_trip")
    direct = houses.houses_ingest(spark, base, database="direct_load")
    assert loaded.exceptAll(direct).isEmpty() and direct.exceptAll(loaded).isEmpty()
