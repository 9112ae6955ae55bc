"""Message validation, staging loads and CSV parsing on small made-up inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.sources import csv_export, staging

GOOD = (
    '{"transaction_id": "t1", "step": 5, "type": "TRANSFER", "amount": 10.5, "nameOrig": "C1", '
    '"oldbalanceOrg": 10.5, "newbalanceOrig": 0, "nameDest": "C2", "oldbalanceDest": null, '
    '"event_timestamp": "2026-03-09T13:01:11.802406+00:00", "channel": "app"}'
)
# Each of these messages is made up to break one rule.
BAD = {
    1: ("{oops", "unparsable"),
    2: ("[1]", "not_object"),
    3: ("", "unparsable"),
    4: ("null", "not_object"),
    5: ('{"transaction_id": "t2", "step": 5, "type": "TRANSFER", "amount": "1,250.00", "nameOrig": "C1", "nameDest": "C2"}', "wrong_type"),
    6: ('{"transaction_id": "t3", "step": 5, "type": "TRANSFER", "amount": 1.0, "nameOrig": "C1"}', "missing_field"),
    7: ('{"transaction_id": "t4", "step": 5.0, "type": "TRANSFER", "amount": 1.0, "nameOrig": "C1", "nameDest": "C2"}', "wrong_type"),
    8: ("﻿" + GOOD, "unparsable"),
}


def _line(tid, extra=""):
    return f'{{"transaction_id": "{tid}", "step": 1, "amount": 2.5, "fraud_probability": 0.1, "is_flagged": 0{extra}}}'


def test_reload_adds_nothing_and_keeps_first_values(spark, scratch):
    table = f"{scratch}/speed"
    loads = [
        [(1, "b1", _line("1")), (2, "b1", _line("2")), (3, "b1", _line("2").replace("2.5", "9.0"))],
        [(4, "b2", _line("2").replace("2.5", "7.0")), (5, "b2", _line("3"))],
        [(6, "b3", _line("2")), (7, "b3", _line("3"))],
    ]
    sizes = []
    for k, lines in enumerate(loads, start=1):
        df = spark.createDataFrame(lines, "line_id long, bucket string, line string")
        staging.land(spark, df, table, k)
        sizes.append(staging.read_speed_table(spark, table).count())
    assert sizes == [2, 3, 3]
    row = staging.read_speed_table(spark, table).where("transaction_id = '2'").first()
    assert row["amount"] == 2.5 and row["line_id"] == 2


def test_new_field_widens_table(spark, scratch):
    table = f"{scratch}/speed"
    first = spark.createDataFrame([(1, "b1", _line("1"))], "line_id long, bucket string, line string")
    second = spark.createDataFrame([(2, "b2", _line("2", ', "channel": "web"'))], "line_id long, bucket string, line string")
    staging.land(spark, first, table, 1)
    staging.land(spark, second, table, 2)
    rows = {r["transaction_id"]: r["channel"] for r in staging.read_speed_table(spark, table).collect()}
    assert rows == {"1": None, "2": "web"}


def test_csv_rules(spark):
    header = ",".join(csv_export.CSV_HEADER)
    # Made-up export lines, one per rule.
    lines = [
        (1, header),
        (2, "1,TRANSFER,10.0,C1,10.0,0.0,C2,0.0,10.0,1,0\r"),
        (3, "2, TRANSFER,5,C1,,0.0,C2,0.0,5.0,0,0"),
        (4, "3,PAYMENT,NaN,C1,1.0,0.0,M2,0.0,0.0,0,0"),
        (5, '4,PAYMENT,"1,208.72",C1,1.0,0.0,M2,0.0,0.0,0,0'),
        (6, "5,PAYMENT,1.0,C1"),
        (7, "   "),
        (8, header),
    ]
    df = spark.createDataFrame([(i, "f.csv", i, t) for i, t in lines], "line_id long, file_name string, line_no int, line string")
    typed, quarantine = csv_export.parse_export_lines(df)
    got = {r["line_id"]: r for r in typed.collect()}
    assert sorted(got) == [2, 3]
    assert got[3]["type"] == " TRANSFER" and got[3]["oldbalanceOrg"] is None
    assert sorted(r["line_id"] for r in quarantine.collect()) == [4, 5, 6]


def test_csv_inferred_reads_headed_files(spark, scratch):
    header = ",".join(csv_export.CSV_HEADER)
    path = f"{scratch}/exports"
    os.makedirs(path)
    # Made-up export file.
    with open(f"{path}/a.csv", "w") as fh:
        fh.write(header + "\n1,TRANSFER,10.5,C1,10.5,0.0,C2,0.0,10.5,1,0\n2,PAYMENT,3.0,C3,5.0,2.0,M1,0.0,0.0,0,0\n")
    df = csv_export.read_csv_inferred(spark, path)
    types = dict(df.dtypes)
    assert df.count() == 2
    assert types["step"] == "int" and types["amount"] == "double" and types["type"] == "string"


def test_staging_folder_reader(spark, scratch):
    # Made-up staging folder with two hourly subfolders.
    for bucket, lines in (("2026-03-09--13", [_line("1"), _line("2")]), ("2026-03-09--14", [_line("3")])):
        os.makedirs(f"{scratch}/staging/{bucket}")
        with open(f"{scratch}/staging/{bucket}/part-0.json", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    lines = staging.read_staging_folder(spark, f"{scratch}/staging")
    rows = lines.collect()
    assert sorted(r["bucket"] for r in rows) == ["2026-03-09--13", "2026-03-09--13", "2026-03-09--14"]
    assert len({r["line_id"] for r in rows}) == 3
    table = f"{scratch}/speed"
    assert staging.land(spark, lines, table, 1) == 3


def test_landing_keeps_decimals_after_whole_amounts(spark, scratch):
    # Made-up staging lines: whole amounts and an empty new field first.
    first = spark.createDataFrame([(1, '{"transaction_id": "a", "amount": 2, "fee": 1, "memo": null}')], "line_id long, line string")
    later = spark.createDataFrame([(2, '{"transaction_id": "b", "amount": 2.75, "fee": 0.5, "memo": 7.5}')], "line_id long, line string")
    table = f"{scratch}/speed"
    assert staging.land(spark, first, table, 1) == 1
    assert staging.land(spark, first.union(later), table, 2) == 1
    rows = {r.transaction_id: r for r in staging.read_speed_table(spark, table).collect()}
    assert (rows["b"].amount, rows["b"].fee, rows["b"].memo) == (2.75, 0.5, 7.5)
    assert (rows["a"].amount, rows["a"].memo) == (2.0, None)


def test_event_time_needs_a_full_instant(spark):
    texts = ["12:30", "2026-03-09", "2026-03-09T12:30:00", "2026-03-09T12:30:00.5+00:00", "2026-03-09T12:30:00Z", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(C.iso_instant(F.col("t")).isNotNull().alias("ok"))
    assert [r.ok for r in rows.collect()] == [False, False, False, True, True, False]


def test_missing_ratio_gives_no_score(spark):
    rows = spark.createDataFrame([(5.0, None), (5.0, -1.0), (5.0, 4.0)], "amount double, oldbalanceOrg double")
    score = C.near_ratio(C.amount_to_balance_ratio())
    assert [tuple(r) for r in rows.select(score, C.flag_at(score)).collect()] == [(None, 0), (None, 0), (1.0, 1)]
