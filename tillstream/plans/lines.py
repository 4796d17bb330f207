"""Jobs over text lines: tokens and words of received lines, pairs, keyed console lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import lines as ln
from tillstream.operators import words as wd
from tillstream.session import new_work_dir, read_table
from tillstream.sinks import publish_to_archive, write_table, write_text

# Topic that keyed console lines are published to.
TELLER_TOPIC = "teller-events"

SOCKET_LINES = "socket_lines"
PAIR_LINES = "pair_lines"
CONSOLE_LINES = "console_lines"


def line_token_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every received line split on single spaces into positioned tokens."""
    return wd.line_tokens(read_table(spark, folder, SOCKET_LINES))


LINE_TOKEN_SPLIT_SQL = """
SELECT line_id, pos::INTEGER AS pos, token
FROM (SELECT line_id, unnest(string_split(value, ' ')) AS token,
             unnest(generate_series(1, len(string_split(value, ' ')))) AS pos FROM socket_lines)
"""


def token_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts of space-separated tokens over all received lines (batch form)."""
    return wd.token_counts(read_table(spark, folder, SOCKET_LINES))


TOKEN_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM socket_lines) GROUP BY word
"""


def word_count_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with case, Unicode form and punctuation ignored."""
    return wd.folded_word_counts(read_table(spark, folder, SOCKET_LINES))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The hundred most frequent folded words."""
    return wd.top_words(wd.folded_word_counts(read_table(spark, folder, SOCKET_LINES)), k)


def approx_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent folded words with estimated counts, from a fixed-size sketch."""
    return wd.frequent_words(read_table(spark, folder, SOCKET_LINES))


def pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs parsed from ``"name number"`` lines, with their tuple text."""
    return ln.parse_pairs(read_table(spark, folder, PAIR_LINES)).select("line_id", "name", "number", "text")


_PAIR_PARTS_SQL = """
SELECT line_id, value, string_split(value, ' ')[1] AS name, string_split(value, ' ')[2] AS second
FROM pair_lines
"""

PAIR_LINES_SQL = f"""
SELECT line_id, name, TRY_CAST(second AS BIGINT) AS number,
       '(' || chr(39) || name || chr(39) || ', ' || CAST(TRY_CAST(second AS BIGINT) AS VARCHAR) || ')' AS text
FROM ({_PAIR_PARTS_SQL})
WHERE regexp_full_match(second, '-?[0-9]+') AND TRY_CAST(second AS BIGINT) IS NOT NULL
"""

PAIR_LINE_REJECTS_SQL = f"""
SELECT line_id, CASE WHEN second IS NULL THEN 'missing_number' ELSE 'bad_number' END AS reason, value
FROM ({_PAIR_PARTS_SQL})
WHERE second IS NULL OR NOT regexp_full_match(second, '-?[0-9]+') OR TRY_CAST(second AS BIGINT) IS NULL
"""


def export_pairs(pairs: DataFrame, path: str, num_files: int | None = 1) -> None:
    """Save the pairs' tuple text as text lines; fails if ``path`` exists."""
    write_text(pairs.select("text"), path, num_files)


def pair_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parse pair lines, save their tuple text as one text file, and return the pairs."""
    pairs = pair_lines(spark, folder)
    out = f"{new_work_dir(spark, 'pair-export')}/pairs"
    export_pairs(pairs, out, 1)
    return pairs


def pair_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Pair lines that do not parse, with the reason."""
    return ln.pair_rejects(read_table(spark, folder, PAIR_LINES)).select("line_id", "reason", "value")


def keyed_console_produce(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``key:value`` lines as keyed messages, published (UTF-8 bytes) to the teller topic."""
    messages = ln.keyed_messages(read_table(spark, folder, CONSOLE_LINES), "line", ":").select("line_id", "key", "value")
    work = new_work_dir(spark, "keyed-console-produce")
    stored = write_table(messages, f"{work}/messages")
    publish_to_archive(stored, f"{work}/published", TELLER_TOPIC)
    return stored


KEYED_CONSOLE_PRODUCE_SQL = """
SELECT line_id,
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS "key",
       CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) ELSE line END AS "value"
FROM console_lines
"""


def keyed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Console lines that cannot become a clean keyed message, written to a quarantine table."""
    rejects = ln.keyed_rejects(read_table(spark, folder, CONSOLE_LINES), "line", ":").select("line_id", "reason", "line")
    return write_table(rejects, f"{new_work_dir(spark, 'keyed-line-rejects')}/quarantine")


KEYED_LINE_REJECTS_SQL = """
SELECT * FROM (
  SELECT line_id,
         CASE WHEN line = '' THEN 'empty_line'
              WHEN strpos(line, ':') = 0 THEN 'no_separator'
              WHEN strpos(line, ':') = 1 THEN 'empty_key'
              WHEN strpos(line, ':') = length(line) THEN 'empty_value' END AS reason, line
  FROM console_lines) WHERE reason IS NOT NULL
"""
