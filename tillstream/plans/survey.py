"""Survey jobs: the country report and data-quality checks on survey responses.

The country report reads the survey as CSV with a header row, as it is
delivered; the checks also run on the survey held as a table of text columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import survey as sv
from tillstream.schemas import SURVEY_COLUMNS, SURVEY_TEXT_SCHEMA
from tillstream.session import new_work_dir, read_table
from tillstream.sinks import write_table
from tillstream.sources import read_csv

SURVEY = "survey_responses"


def _survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SURVEY).select(*SURVEY_COLUMNS)


def read_survey_csv(spark: SparkSession, path: str, typed: bool = False) -> DataFrame:
    """The survey CSV: every column as text, or with types inferred from the values."""
    if typed:
        return read_csv(spark, path, infer_schema=True)
    return read_csv(spark, path, schema=SURVEY_TEXT_SCHEMA)


def country_report_from_csv(spark: SparkSession, path: str, max_age: float = 40) -> DataFrame:
    """Respondents younger than ``max_age`` per country, from the survey CSV."""
    return sv.count_by_country(read_survey_csv(spark, path), max_age)


def csv_row_count(spark: SparkSession, path: str) -> DataFrame:
    """Number of data rows in the survey CSV (header excluded)."""
    return read_survey_csv(spark, path).agg(F.count(F.lit(1)).alias("count"))


def survey_under_age(spark: SparkSession, folder: str, bound: float = 40) -> DataFrame:
    """Survey rows whose respondent is younger than ``bound``."""
    return sv.under_age(_survey(spark, folder), bound)


SURVEY_UNDER_AGE_SQL = "SELECT * FROM survey_responses WHERE TRY_CAST(trim(Age) AS DOUBLE) < 40"


def survey_core_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The four columns the country report uses, in order."""
    return _survey(spark, folder).select("Age", "Gender", "Country", "state")


SURVEY_CORE_COLUMNS_SQL = "SELECT Age, Gender, Country, state FROM survey_responses"


def survey_bad_age_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Survey rows whose Age is not a plausible whole number of years, written to a quarantine table."""
    bad = sv.bad_age_rows(_survey(spark, folder))
    return write_table(bad, f"{new_work_dir(spark, 'survey-bad-age')}/quarantine")


SURVEY_BAD_AGE_ROWS_SQL = """
SELECT * FROM survey_responses
WHERE NOT coalesce(regexp_full_match(trim(Age, ' ' || chr(9) || chr(10) || chr(13)), '[0-9]{1,3}')
                   AND TRY_CAST(trim(Age, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) <= 120, false)
"""


def survey_duplicate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions that occur more than once with every field identical."""
    return sv.duplicate_submissions(_survey(spark, folder))


SURVEY_DUPLICATE_SUBMISSIONS_SQL = (
    "SELECT *, count(*) AS copies FROM survey_responses GROUP BY ALL HAVING count(*) >= 2"
)


# The survey's questions; the columns before them describe the respondent.
QUESTIONS = SURVEY_COLUMNS[SURVEY_COLUMNS.index("self_employed") : SURVEY_COLUMNS.index("obs_consequence") + 1]


def survey_answer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly the answers to each two survey questions go together."""
    return sv.answer_links(_survey(spark, folder), QUESTIONS)
