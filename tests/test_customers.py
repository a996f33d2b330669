"""Customer history, dimension and customer reports."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import normalized
from shelfwise.plans import customers as C
from shelfwise.schemas import CUSTOMER_COLUMNS
from shelfwise.session import run_folder
from shelfwise.sources.tables import RawLayer

REPORTS = [
    ("customer_dim", C.run_customer_dim),
    ("customer_as_of", C.run_customer_as_of),
    ("customers_removed", C.run_customers_removed),
    ("customer_version_stats", C.run_customer_version_stats),
    ("customer_email_clashes", C.run_customer_email_clashes),
    ("column_fill_profile", C.run_column_fill_profile),
    ("null_first_sales_date_count", C.run_null_first_sales_date_count),
    ("customer_change_set", C.run_customer_change_set),
    ("customer_duplicate_keys", C.run_customer_duplicate_keys),
    ("new_customers_per_extract", C.run_new_customers_per_extract),
]


def test_scd2_laws(spark, odd):
    hist = C.run_customer_scd2(spark, odd)
    assert hist.filter("end_date IS NULL").groupBy("customer_sk").count().filter("count > 1").count() == 0
    assert hist.filter("end_date IS NOT NULL AND end_date < start_date").count() == 0


def test_rerun_of_same_copy_changes_nothing(spark, sf0001):
    raw = RawLayer(spark, sf0001)
    first = C.extract_dates(raw.customer_extract)[0]
    copy = raw.customer_extract.filter(f"extract_date = DATE'{first}'")
    root = run_folder(spark, "test_rerun")
    args = (f"{root}/snap", copy, first, f"{root}/q", f"{root}/stage")
    once = normalized(C.apply_customer_extract(spark, *args).collect())
    twice = normalized(C.apply_customer_extract(spark, *args).collect())
    assert once == twice


# Hand-worked history: one varying column per case, three daily runs.
# Values are made up for the test.
DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
ABSENT = object()
CASES = {
    1: ("email", ["a", "a", "a"]),
    2: ("email", [ABSENT, "a", "a"]),
    3: ("email", ["a", "b", "b"]),
    4: ("email", ["a", "b", "a"]),
    5: ("email", [None, None, None]),
    6: ("email", [None, "a", "a"]),
    7: ("birth_year", [None, 0, 0]),
    8: ("email", ["a", ABSENT, ABSENT]),
}


def _copies(spark):
    rows = []
    for key, (column, values) in CASES.items():
        for day, v in zip(DAYS, values):
            if v is ABSENT:
                continue
            row = {c: None for c in CUSTOMER_COLUMNS}
            row.update(
                salutation="Mr.", preferred_cust_flag="Y", first_sales_date_sk=1, customer_sk=key,
                login="l", current_cdemo_sk=1, first_name="F", current_hdemo_sk=1, current_addr_sk=1,
                last_name="L", customer_id=f"C{key}", last_review_date_sk=1, birth_month=1,
                birth_country="X", birth_year=1970, birth_day=1, email_address="e", first_shipto_date_sk=1,
            )
            row["email_address" if column == "email" else column] = v
            rows.append((day,) + tuple(row[c] for c in CUSTOMER_COLUMNS))
    schema = "extract_date date, " + ", ".join(
        f"c_{c} {'bigint' if c.endswith('_sk') or c.startswith('birth_') and c != 'birth_country' else 'string'}"
        for c in CUSTOMER_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


def _versions(df, column):
    out = {}
    for r in df.collect():
        v = r["email_address" if column == "email" else column]
        start = r.start_date.day
        end = "" if r.end_date is None else r.end_date.day
        out.setdefault(r.customer_sk, set()).add((v, start, end))
    return out


STANDARD = {
    1: {("a", 1, "")},
    2: {("a", 2, "")},
    3: {("a", 1, 2), ("b", 2, "")},
    4: {("a", 1, 2), ("b", 2, 3), ("a", 3, "")},
    5: {(None, 1, "")},
    6: {(None, 1, 2), ("a", 2, "")},
    7: {(None, 1, 2), (0, 2, "")},
    8: {("a", 1, "")},
}
COMPAT = {
    1: {("a", 1, "")},
    2: {("a", 2, "")},
    3: {("a", 1, 3), ("b", 2, "")},
    4: {("a", 1, 2), ("b", 2, 3)},
    5: {(None, 1, ""), (None, 2, ""), (None, 3, "")},
    6: {(None, 1, ""), ("a", 2, "")},
    7: {(None, 1, "")},
    8: {("a", 1, "")},
}


def test_worked_history_standard(spark):
    copies = _copies(spark)
    runs = C.replay_customer_extracts(spark, copies, run_folder(spark, "test_hist"))
    one_pass = C.customer_history(copies)
    for key, (column, _) in CASES.items():
        assert _versions(runs, column)[key] == STANDARD[key], key
        assert _versions(one_pass, column)[key] == STANDARD[key], key


def test_worked_history_compat(spark):
    copies = _copies(spark)
    hist = C.customer_history_compat(spark, copies, run_folder(spark, "test_compat"))
    for key, (column, _) in CASES.items():
        assert _versions(hist, column)[key] == COMPAT[key], key


def test_conflicting_key_is_quarantined(spark):
    copies = _copies(spark)
    clash = copies.filter("c_customer_sk = 1").withColumn("c_email_address", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("z"))
    both = copies.unionByName(clash.filter("extract_date = DATE'2024-01-02'"))
    hist = C.customer_history(both)
    assert _versions(hist, "email")[1] == {("a", 1, "")}
