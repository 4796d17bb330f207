"""Survey jobs: CSV reading with odd fields, age rules, and the country report."""

from __future__ import annotations

import csv


from tillstream.operators import survey as sv
from tillstream.plans import survey
from tillstream.schemas import SURVEY_COLUMNS


def write_csv(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        w.writerow(SURVEY_COLUMNS)
        for r in rows:
            w.writerow(r)


def row(age, country, comments="NA", gender="M"):
    r = ["2026-03-01 10:00:00", age, gender, country, "NA"] + ["No"] * 21 + [comments]
    return r


# Made-up survey answers with awkward CSV content, for this test only.
ROWS = [
    row("31", "Aland"), row("39", "Aland"), row("40", "Aland"), row("40.0", "Aland"), row(" 32 ", "Aland "),
    row("NA", "Borea"), row("", "Borea"), row("forty", "Borea"), row("-1", "Borea"), row("329", "Borea"),
    row("25", "Borea", comments='said "hi", then left'), row("26", "Borea", comments="line one\nline two"),
    row("26", "Borea", comments="line one\nline two"),
]


def test_csv_reads_every_field_back(spark, scratch):
    path = f"{scratch}/survey.csv"
    write_csv(path, ROWS)
    df = survey.read_survey_csv(spark, path)
    assert df.columns == SURVEY_COLUMNS
    got = sorted(tuple("" if v is None else v for v in r) for r in df.collect())
    assert got == sorted(tuple(r) for r in ROWS)
    assert survey.csv_row_count(spark, path).first()["count"] == len(ROWS)


def test_country_report_counts_under_forty_exactly_as_written(spark, scratch):
    path = f"{scratch}/survey.csv"
    write_csv(path, ROWS)
    got = {r.Country: r["count"] for r in survey.country_report_from_csv(spark, path).collect()}
    assert got == {"Aland": 2, "Aland ": 1, "Borea": 4}


def test_typed_load_infers_numbers(spark, scratch):
    path = f"{scratch}/typed.csv"
    write_csv(path, [row("31", "Aland"), row("45", "Borea")])
    df = survey.read_survey_csv(spark, path, typed=True)
    assert dict(df.dtypes)["Age"] == "int"


def test_age_rules(spark):
    ages = ["31", " 32 ", "\t7\t", "120", "121", "40.0", "NA", "", None, "-1", "forty", "0", "1000", "+5"]
    df = spark.createDataFrame([(a,) for a in ages], "Age string")
    bad = sorted("<null>" if r.Age is None else r.Age for r in sv.bad_age_rows(df).collect())
    assert bad == sorted(["121", "40.0", "NA", "", "<null>", "-1", "forty", "1000", "+5"])
    young = sorted(r.Age for r in sv.under_age(df, 40).collect())
    assert young == sorted(["31", " 32 ", "\t7\t", "-1", "0", "+5"])


def test_duplicates_treat_null_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), ("b", "y"), ("b", "y"), ("b", "y ")], "a string, b string")
    got = sorted((r.a, r.b, r.copies) for r in sv.duplicate_submissions(df).collect())
    assert got == [("a", None, 2), ("b", "y", 2)]
