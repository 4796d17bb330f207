"""Reject documents whose text statistics are outliers among their language and source.

Each group's centre and covariance come from the minimum covariance determinant:
the three quarters of its documents that lie closest together.  They are searched
by concentration steps from the group's medians and from small random samples, and
the search that ends with the smallest determinant counts.  Junk in a group hence
does not widen what counts as usual there.

The estimates of a source are blended with those of its language, and these with
the whole corpus, by the numbers of documents behind them: the fewer a group has,
the more the wider one counts.  Wider estimates are pooled from those of sources.  Everything runs as DataFrame expressions; a step
moves one row of sums for each group and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tables import saved
from tillstream.session import broadcast_if_small, read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Transformed statistics, and the least spread that each is taken to have.
FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "ln(1 + 100 * n_symbols / n_words)": 0.5,
    "ln(1 + 100 * n_dup_lines / n_words)": 0.5,
    "ln(1 + 100 * n_repeat_words / n_words)": 0.75,
    "ln(1 + 100 * n_capitals / word_chars)": 0.35,
}
SUBSET = 0.75
# Covariance of all normal rows over that of the nearest three quarters, in five dimensions.
CONSISTENCY = 1.41
# Steps of every search, and further steps of the best one.
SEARCH_STEPS = 2
LAST_STEPS = 2
# Searches for a group's closest documents: one from its medians, the others from samples of about so many rows.
SEARCHES = 3
SAMPLE_ROWS = 12
# Documents of a group that weigh as much as the wider group around it.
BLEND_ROWS = 50
# Fewest documents of which the nearest three quarters leave one out; a smaller group is judged by the wider one alone.
LEAST_ROWS = 4
# Squared Mahalanobis distance; normal rows exceed it once in a billion.
CUTOFF = 50.0


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more."""

    def covered(windows: Column) -> Column:
        def marked(ordered: Column) -> Column:
            same = lambda a, i: F.get(ordered, i)["hash"] == a["hash"]
            repeated = F.filter(ordered, lambda a, i: F.coalesce(same(a, i - 1), F.lit(False)) | F.coalesce(same(a, i + 1), F.lit(False)))
            places = F.sort_array(F.transform(repeated, lambda a: a["at"]))
            start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
            add = lambda acc, at: F.struct((at + WINDOW).alias("upto"), (acc["n"] + at + WINDOW - F.greatest(acc["upto"], at)).alias("n"))
            return F.aggregate(places, start, add, lambda acc: acc["n"])

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(ordered, marked)).otherwise(0)

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return _let(F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))), covered)

    return F.when(F.size(words) > WINDOW, _let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)).otherwise(0)


def text_statistics(docs: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """``doc`` (the input row as a struct, or its ``carry`` columns), ``lang``, ``source`` and counts over the whole text."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    rows = docs.select(
        F.struct(*(carry or docs.columns)).alias("doc"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        counts.alias("counts"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    return rows.select("*", *(F.col(f"counts.{n}").cast("long").alias(n) for n in ("n_words", "n_repeat_words"))).drop("counts")


def _group() -> Column:
    """A number for the row's language and source, null or not.

    Joins on one number are broadcast as small tables.  On any other key, every
    executor sets aside a whole page of memory, often 32 MB, for each of them.
    """
    return F.xxhash64(*(c for name in ("lang", "source") for c in (F.col(name).isNull(), F.col(name))))


def _sum(columns: list[Column]) -> Column:
    return reduce(Column.__add__, columns)


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance of ``x`` from the group's centre ``m0``.. by its triangular factor ``l00``.."""
    y: list[Column] = []
    for i in range(len(x)):
        rest = [F.col(f"l{i}{j}") * y[j] for j in range(i)]
        y.append((x[i] - F.col(f"m{i}") - (_sum(rest) if rest else F.lit(0.0))) / F.col(f"l{i}{i}"))
    return _sum([v * v for v in y])


def _factor(groups: DataFrame, floors: list[float]) -> DataFrame:
    """Adds the triangular (Cholesky) factor ``l`` of the covariance ``c`` to each group."""
    for i in range(len(floors)):
        for j in range(i + 1):
            done = [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)]
            left = F.col(f"c{i}{j}") - (_sum(done) if done else F.lit(0.0))
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(left, F.lit(floors[i] ** 2 / 100))) if i == j else left / F.col(f"l{j}{j}"))
    return groups


def _estimates(rows: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Number of rows ``n``, centre ``m0``.. and covariance ``c00``.. of each language and source, by minimum covariance determinant."""
    lower = [(i, j) for i in range(len(names)) for j in range(i + 1)]

    def moments(groups: GroupedData, factor: float) -> DataFrame:
        """Centre and covariance, with the triangular factor of the latter."""
        spread = [(factor * F.covar_pop(names[i], names[j]) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in lower]
        return _factor(groups.agg(*(F.avg(n).alias(f"m{i}") for i, n in enumerate(names)), *spread), floors)

    def fitted(rows: DataFrame, fits: DataFrame) -> DataFrame:
        return rows.join(fits.withColumnRenamed("fit", "of"), F.col("fit") == F.col("of")).drop("of")

    # First guesses: medians and median distances from them, and the moments of samples.
    rows = rows.select(_group().alias("group"), "lang", "source", *names)
    own = F.first(F.struct("lang", "source")).alias("own")
    middle = rows.groupBy("group").agg(own, F.count("*").alias("n"), *(F.percentile_approx(n, 0.5).alias(f"m{i}") for i, n in enumerate(names)))
    middle = broadcast_if_small(middle)
    centred = rows.join(middle.drop("own"), "group")
    fit = lambda number: F.shiftleft("group", 2).bitwiseOR(F.lit(number)).alias("fit")  # a group's searches, up to four
    group_of = F.shiftright("fit", 2)
    off = [F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(n) - F.col(f"m{i}")), 0.5), F.lit(floors[i])) for i, n in enumerate(names)]
    medians = centred.groupBy(fit(0)).agg(
        *(F.first(f"m{i}").alias(f"m{i}") for i in range(len(names))),
        *(o.alias(f"l{i}{i}") for i, o in enumerate(off)),
        *(F.lit(0.0).alias(f"l{i}{j}") for i, j in lower if i != j),
    )
    guesses = medians
    for number in range(1, SEARCHES):
        drawn = F.pmod(F.xxhash64(F.lit(number), *names), F.col("n")) < SAMPLE_ROWS
        sampled = moments(centred.where(drawn).groupBy(fit(number)), 1.0)
        guesses = guesses.unionByName(sampled.select(medians.columns))

    searched = rows.select(F.explode(F.array(*map(fit, range(SEARCHES)))).alias("fit"), *names)
    determinant = _sum([F.log(F.col(f"l{i}{i}")) for i in range(len(names))])
    for step in range(SEARCH_STEPS + LAST_STEPS):
        if step == SEARCH_STEPS:
            best = guesses.groupBy(group_of).agg(F.min_by(F.struct(*guesses.columns), F.struct(determinant, "fit")).alias("best"))
            guesses = best.select("best.*")
        near = fitted(searched, broadcast_if_small(guesses)).select("fit", *names, _distance([F.col(n) for n in names]).alias("distance"))
        cuts = broadcast_if_small(near.groupBy("fit").agg(F.percentile_approx("distance", SUBSET).alias("cut")))
        guesses = moments(fitted(near, cuts).where("distance <= cut").groupBy("fit"), CONSISTENCY)
    found = guesses.join(middle.select(F.shiftright(F.shiftleft("group", 2), 2).alias("of"), "own", "n"), group_of == F.col("of"))
    return found.select("own.*", "n", *(f"m{i}" for i in range(len(names))), *(f"c{i}{j}" for i, j in lower))


def _pooled(groups: GroupedData, size: int) -> DataFrame:
    """Centre and covariance of several groups taken together, from those of each."""
    n = F.sum("n")
    mean = lambda value: F.sum(F.col("n") * value) / n
    centre = [mean(F.col(f"m{i}")) for i in range(size)]
    spread = [
        (mean(F.col(f"c{i}{j}") + F.col(f"m{i}") * F.col(f"m{j}")) - centre[i] * centre[j]).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)
    ]
    return groups.agg(n.alias("n"), *(m.alias(f"m{i}") for i, m in enumerate(centre)), *spread)


def _blend(own: Column, wider: Column, n: Column) -> Column:
    weight = F.when(n >= LEAST_ROWS, n / (n + BLEND_ROWS)).otherwise(0.0)
    return weight * own + (1 - weight) * wider


def outlier_verdicts(stats: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``stats`` with ``base_failed``, ``distance`` and ``kept``.

    Fewer than 20 words, or over 30% of words in repeated passages, fail a
    document outright.  The others are compared with what is usual in their
    language and source.  A null language or source is a group of its own.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    names, floors = [f"x{i}" for i in range(len(FEATURES))], list(FEATURES.values())
    passed = stats.where(~failed).selectExpr("lang", "source", *(f"{e} AS {n}" for e, n in zip(FEATURES, names)))

    sources = saved(_estimates(passed, names, floors), "usual-statistics")
    numbers = [c for c in sources.columns if c[0] in "mc"]
    corpus = _pooled(sources.groupBy(), len(names)).first()
    languages = _pooled(sources.groupBy("lang"), len(names))
    languages = languages.select("lang", *(_blend(F.col(c), F.lit(corpus[c]).cast("double"), F.col("n")).alias(c) for c in numbers))
    groups = sources.alias("s").join(languages.alias("w"), F.expr("s.lang <=> w.lang"))
    groups = groups.select("s.lang", "s.source", *(_blend(F.col(f"s.{c}"), F.col(f"w.{c}"), F.col("s.n")).alias(c) for c in numbers))
    groups = _factor(groups.select(_group().alias("of"), *numbers), floors)

    features = [F.when(~F.col("base_failed"), F.expr(e)) for e in FEATURES]
    judged = stats.join(broadcast_if_small(groups), _group() == F.col("of"), "left").withColumn("distance", _distance(features))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    return judged.select(*stats.columns, "distance", kept.alias("kept"))


def text_quality(docs: DataFrame, *, carry: Sequence[str] | None = None, **options) -> DataFrame:
    """Statistics and verdict of each document; null and empty texts have no words and fail.

    Repeated rows all count, and get the same verdict.  The statistics are written
    once, together with the input row or its ``carry`` columns.
    """
    return outlier_verdicts(saved(text_statistics(docs, carry), "text-statistics"), **options)


def usual_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``text_quality`` keeps, all columns unchanged.

    A verdict depends on text, language and source alone.  Rejected documents are
    hence known by two 64-bit hashes of these, and dropped by them: texts are
    measured once and no copy of them is written.  Ids may be null or repeat.
    """
    content = [F.col("text"), *(c for name in ("lang", "source") for c in (F.col(name).isNull(), F.col(name).cast("string")))]
    key = F.struct(*(F.xxhash64(F.lit(seed), *content).alias(f"hash{seed}") for seed in (1, 2)))
    judged = text_quality(docs.select("text", "lang", "source", key.alias("key")), carry=["key"], **options)
    rejected = broadcast_if_small(judged.where("NOT kept").select(F.col("doc.key").alias("rejected_key")).distinct())
    return docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key")).join(rejected, F.col("key") == F.col("rejected_key"), "left_anti").select("doc.*")


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    found = text_quality(read_table(spark, folder, "documents"), carry=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc.doc_id", *counts, "base_failed", "kept", "n_capitals", "distance")
