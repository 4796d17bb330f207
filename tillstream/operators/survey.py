"""Survey operators: age parsing, filters, quarantine and duplicate detection."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import strip_space

# Largest age, in years, accepted as plausible.
MAX_PLAUSIBLE_AGE = 120


# A decimal number; casts alone also take texts such as 30d, 0x1p3 or -Infinity.
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def age_number(c) -> Column:
    """Age read as a number with surrounding spaces ignored; null when it is not one."""
    text = strip_space(c)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def under_age(survey: DataFrame, bound: float = 40, column: str = "Age") -> DataFrame:
    """Rows whose age is a number strictly below ``bound``; others, nulls included, drop out."""
    return survey.where(age_number(column) < F.lit(bound))


def count_by_country(survey: DataFrame, max_age: float = 40) -> DataFrame:
    """Respondents younger than ``max_age`` per country, country exactly as written."""
    return under_age(survey, max_age).groupBy("Country").agg(F.count("*").alias("count"))


def valid_age(c) -> Column:
    """Age is one to three decimal digits (after removing surrounding white space), at most 120."""
    t = strip_space(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(t.rlike(r"^[0-9]{1,3}\z") & (t.try_cast("int") <= MAX_PLAUSIBLE_AGE), F.lit(False))


def bad_age_rows(survey: DataFrame, column: str = "Age") -> DataFrame:
    """Rows whose age is not a plausible whole number of years."""
    return survey.where(~valid_age(column))


def duplicate_submissions(survey: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (null equal to null), with their size."""
    groups = survey.groupBy(*survey.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


# Texts that stand for no answer, as null does.
NO_ANSWER = ["", "NA"]


def answer_links(survey: DataFrame, questions: list[str]) -> DataFrame:
    """How strongly the answers to each two questions go together: chi-squared and Cramer's V.

    Only rows that answer both questions of a pair count for it.  Every pair gets
    a row; its measures are null where one of the questions has fewer than two
    different answers.  Each task counts combinations of answers before the
    shuffle, so what moves grows with the answers, not with the rows.
    """
    pairs = list(combinations(questions, 2))
    answer = {q: F.when(~F.col(q).isin(NO_ANSWER), F.col(q)) for q in questions}
    both = F.array(*(F.struct(answer[a].alias("a"), answer[b].alias("b")) for a, b in pairs))
    given = survey.select(F.posexplode(both).alias("pair", "given")).select("pair", "given.*").where("a IS NOT NULL AND b IS NOT NULL")

    seen = given.groupBy("pair", "a", "b").agg(F.count("*").alias("seen"))
    total = lambda *keys: F.sum("seen").over(Window.partitionBy("pair", *keys))
    cells = seen.select("*", total().alias("n"), (total("a").cast("double") * total("b") / total()).alias("expected"))
    sums = cells.groupBy("pair").agg(
        F.max("n").alias("n"),
        F.least(F.countDistinct("a"), F.countDistinct("b")).alias("answers"),
        # A combination that never occurs adds what was expected of it.
        (F.sum((F.col("seen") - F.col("expected")) ** 2 / F.col("expected")) + F.max("n") - F.sum("expected")).alias("chi2"),
    )
    names = F.array(*(F.struct(F.lit(a).alias("question_a"), F.lit(b).alias("question_b")) for a, b in pairs))
    every = survey.sparkSession.range(1).select(F.posexplode(names).alias("pair", "names")).select("pair", "names.*")
    chi2 = F.when(F.col("answers") >= 2, F.greatest("chi2", F.lit(0.0)))
    return every.join(sums, "pair", "left").select(
        "question_a", "question_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        chi2.alias("chi2"), F.sqrt(chi2 / (F.col("n") * (F.col("answers") - 1))).alias("cramers_v"),
    )
