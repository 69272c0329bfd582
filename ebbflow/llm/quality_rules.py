"""Keep documents whose characters and common words look like natural text.

A document's shares of character classes and of common words are compared
with those of each reference language by Jensen-Shannon distance. A text far from
all of them may be in another language: it is then held to what all languages
share, letters that form words and a few words that return often. All of it is
column expressions: one scan, no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The twenty most frequent words of each reference language, in order of frequency.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as by be this are at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que pour est dans qui par sur pas au avec",
    "es": "de la que el en y los se las del un por con no una su para al es lo",
}
#: Shares of small letters (and those of scripts without capitals), capitals, digits, white space, punctuation and
#: all other characters in running text of these languages.
CLASS_SHARES = [0.795, 0.02, 0.005, 0.16, 0.019, 0.001]
SPACE = r"[\x20\x09-\x0D]+"
#: Words of a repeat window.
WINDOW = 8


def word_share(rank: int) -> float:
    """Share of running text that the word of this rank takes, from 1."""
    return 0.06 / rank ** 0.8


def divergence(p: Column, q: list[float]) -> Column:
    """Jensen-Shannon distance, 0 to 1, of an array of shares from fixed ones."""
    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    terms = F.zip_with(p, F.array(*map(F.lit, q)),
                       lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)),
                           lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _let(F.sort_array(F.transform(F.filter(
            s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
            lambda x: x["i"])), lambda at: F.aggregate(
                F.transform(at, lambda x, k: F.least(
                    F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)))),
                F.lit(0), lambda total, x: total + x)))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(windows(words), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).cast("long")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _length_without(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, ""))


def _word_distance(words: Column) -> Column:
    """Distance from the nearest language by the shares of its common words."""
    every = sorted({w for line in COMMON_WORDS.values() for w in line.split()})

    def nearest(found: Column) -> Column:
        distinct = F.array_distinct(found)
        starts = F.transform(distinct, lambda w: F.array_position(found, w))
        counts = _let(starts, lambda s: F.transform(s, lambda x, i: F.coalesce(
            F.get(s, i + 1), F.size(found) + F.lit(1)) - x))
        return _let(F.map_from_arrays(distinct, counts), lambda n: F.least(*(
            language(n, line.split()) for line in COMMON_WORDS.values())))

    def language(counts: Column, line: list[str]) -> Column:
        own = F.transform(F.array(*map(F.lit, line)), lambda w: F.coalesce(
            F.try_element_at(counts, w), F.lit(0)) / F.size(words))
        shares = [word_share(i + 1) for i in range(len(line))]
        return _let(own, lambda p: divergence(F.concat(p, F.array(
            1 - F.aggregate(p, F.lit(0.0), lambda s, x: s + x))), [*shares, 1 - sum(shares)]))

    return _let(F.sort_array(F.filter(words, lambda w: w.isin(every))), nearest)


def _profile_distance(words: Column, ranks: int = 20) -> Column:
    """Distance of a text's own most frequent words from the shares such words take.

    It needs no reference language: in running text a few words return often and most
    are rare, unlike in lists (no word returns) or in the same few words over and over.
    """
    def lengths(placed: Column) -> Column:
        starts = F.filter(F.transform(placed, lambda w, i: F.when(
            (i == 0) | (F.get(placed, i - 1) != w), i)), lambda i: i.isNotNull())
        return _let(starts, lambda s: F.transform(
            s, lambda at, i: F.coalesce(F.get(s, i + 1), F.size(placed)) - at))

    counts = _let(F.sort_array(F.transform(words, F.lower)), lengths)
    top = F.transform(F.slice(F.concat(F.sort_array(counts, asc=False), F.array_repeat(
        F.lit(0), ranks)), 1, ranks), lambda n: n / F.size(words))
    shares = [word_share(i + 1) for i in range(ranks)]
    return _let(top, lambda p: divergence(F.concat(p, F.array(
        1 - F.aggregate(p, F.lit(0.0), lambda s, x: s + x))), [*shares, 1 - sum(shares)]))


def judge(docs: DataFrame, max_class_distance: float = 0.185,
          max_word_distance: float = 0.33, max_profile_distance: float = 0.25,
          min_words: int = 25) -> DataFrame:
    """Measures and verdict of every document.

    Returns the columns of ``docs`` as the struct ``row`` with ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``class_distance``, ``word_distance``, ``profile_distance``
    and ``kept``.
    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of
    their words in repeated windows. Others are kept unless their characters are
    far from those of running text, or their common words are far both from every
    reference language and, by ``profile_distance``, from how often words return in
    any language. (That distance is null where a reference matches.) So clean texts
    stay in languages without a reference too. Shares of short texts vary by chance,
    so in texts of n words the limits rise by 5/n (3.5/n for ``word_distance``), and
    texts below ``min_words`` are not held to them. Null texts count as empty and so
    fail; rows may repeat, and other columns may have any name.
    """
    text, rest = F.col("text"), F.col("rest")
    split = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    cut = split.select(
        "row", F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.char_length(text).alias("chars"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "").alias("rest"))
    counted = cut.select(
        "row", "words", "chars", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.char_length(rest).alias("not_lower"),
        *((F.char_length(rest) - _length_without(rest, pattern)).alias(name) for name, pattern in (
            ("upper", r"\p{Lu}+"), ("digit", r"\p{N}+"), ("space", SPACE),
            ("punctuation", r"""[.,;:'"!?()\-]+"""), ("n_symbols", r"[#*$%&|<>]+"))))
    known = ["upper", "digit", "space", "punctuation"]
    shares = F.transform(F.array(
        F.col("chars") - F.col("not_lower"), *known,
        F.col("not_lower") - sum((F.col(k) for k in known), F.lit(0))),
        lambda n: n / F.greatest(F.col("chars"), F.lit(1)))
    measured = counted.select(
        "row", "n_words", (F.col("chars") - F.col("space")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
         ).alias("base_failed"),
        divergence(shares, CLASS_SHARES).alias("class_distance"),
        F.when(F.col("n_words") > 0, _word_distance(F.col("words"))).alias("word_distance"), "words")
    some = F.greatest("n_words", F.lit(1))
    strange = F.col("word_distance") > max_word_distance + 3.5 / some
    profiled = measured.withColumn("profile_distance", F.when(
        (F.col("n_words") >= min_words) & strange, _profile_distance(F.col("words")))).drop("words")
    far = (F.col("n_words") >= min_words) & (
        (F.col("class_distance") > max_class_distance + 5 / some)
        | (F.col("profile_distance") > max_profile_distance + 5 / some))
    return profiled.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))


def keep_natural(docs: DataFrame, **limits: float) -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns."""
    # Without a part that Spark may not move, it would copy the whole verdict
    # into a filter below the measures, and compute each of them many times.
    fixed = F.col("kept") & (F.spark_partition_id() >= 0)
    return judge(docs, **limits).select("row", fixed.alias("kept")).where("kept").select("row.*")
