"""Word counting and tokenising over free-text lines (``seq, line``).

Lines are cut at single separator characters with
:func:`ebbflow.functions.text.split_tokens`: empty pieces are tokens, except
trailing ones. Words keep case, punctuation and Unicode exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.functions.text import split_tokens
from ebbflow.plans import ordered


def tokenize(lines: DataFrame, sep: str = " ", line_col: str = "line",
             token_col: str = "word") -> DataFrame:
    """One row per token: ``seq``, 0-based ``pos`` and the token."""
    return lines.select("seq", F.posexplode(split_tokens(line_col, sep))
                        .alias("pos", token_col))


def _split_sql(sep: str) -> str:
    return (f"CASE WHEN line = '' THEN [''] "
            f"WHEN regexp_replace(line, '{sep}+$', '') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace(line, '{sep}+$', ''), '{sep}') END")


TOKENS_SQL = f"""
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word FROM (
  SELECT seq, toks, unnest(range(1, len(toks) + 1)) AS i FROM (
    SELECT seq, {_split_sql(' ')} AS toks FROM text_lines))
"""

TOKENIZE_LINES_SQL = TOKENS_SQL

BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n
FROM ({TOKENS_SQL})
"""

RECOVERABLE_WORD_COUNT_SQL = f"""
SELECT word || '_' || CAST(n AS VARCHAR) AS payload, word, n FROM (
  SELECT word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n
  FROM ({TOKENS_SQL}))
"""

TOKEN_LOG_SQL = f"""
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token FROM (
  SELECT seq, toks, unnest(range(1, len(toks) + 1)) AS i FROM (
    SELECT seq, {_split_sql(',')} AS toks FROM text_lines))
"""


def word_count(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Occurrences of every distinct token over all lines.

    Counting is combined map-side, so a very frequent word is reduced to one
    partial count per task before the shuffle.
    """
    return (tokenize(lines, sep).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")))


def running_word_count(lines: DataFrame, sep: str = " ",
                       target_rows: int = ordered.DEFAULT_TARGET_ROWS
                       ) -> DataFrame:
    """Per occurrence, in ``(seq, pos)`` order: how often its word occurred.

    Frequent words are split into ranges of ``seq`` and stitched with prefix
    counts, so no word's occurrences meet in one task.
    """
    tokens = tokenize(lines, sep)
    return (ordered.row_number(tokens, "word", ["seq", "pos"], "n",
                               target_rows)
            .select("seq", F.col("pos").cast("int"), "word",
                    F.col("n").cast("long")))


def word_count_messages(counts: DataFrame) -> DataFrame:
    """Message payloads ``<word>_<n>`` for running counts."""
    return counts.select(F.concat(F.col("word"), F.lit("_"),
                                  F.col("n").cast("string")).alias("payload"),
                         "word", "n")


def token_log(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Comma-separated tokens of every line as ``seq, pos, token`` rows."""
    return tokenize(lines, sep, token_col="token").select(
        "seq", F.col("pos").cast("int"), "token")
