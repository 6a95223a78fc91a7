"""Quality rules: lines that many documents of a host share, and basic text measures.

Lines are compared in a normal form and counted over the distinct texts of each
host. A line found in more than a set share of them is boilerplate and stays in one
of them only. A document that loses more than half of its words that way has
little of its own and is rejected. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line may stand in this share of a host's different texts, and in FEWEST_TEXTS of any host.
TEXT_SHARE = 0.05
FEWEST_TEXTS = 5
#: Share of its words that a document may lose.
LOSS = 0.5

SHORTEST = 50
REPEATED = 50   # per cent


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    for space in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _lines(text: Column) -> Column:
    """The lines with a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def normal_form(line: Column) -> Column:
    """Letters only, in lower case, with single spaces for everything between them."""
    return F.trim(F.lower(F.regexp_replace(line, r"[^\p{L}]+", " ")))


def measure(documents: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """The given columns with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    n_dup_lines counts lines equal to an earlier one; n_repeat_words the words in
    windows of three words that the text has twice or more. A null text has no words.
    """
    own = [F.col(c) for c in columns]
    content = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        *own, words(content).alias("_words"), _lines(content).alias("_lines"),
        (F.length(content) - F.length(F.regexp_replace(content, r"[#*$%&|<>]", ""))).alias("n_symbols"))
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1),
                                      F.get("_words", i + 2)).alias("h"), i.alias("i"))))
    counted = split.select(
        *own, F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("_windows"))
    # Equal windows lie side by side once sorted. Most texts have none and skip the sort.
    repeats = F.size(F.array_distinct(F.col("_windows.h"))) < F.size("_windows")
    sorted_windows = counted.withColumn("_sorted", F.when(repeats, F.sort_array("_windows")))
    near = sorted_windows.withColumn("_at", F.sort_array(F.transform(
        F.filter("_sorted", lambda w, k: w["h"].eqNullSafe(F.get("_sorted", k - 1)["h"])
                 | w["h"].eqNullSafe(F.get("_sorted", k + 1)["h"])), lambda w: w["i"])))
    steps = F.transform("_at", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - i, F.lit(3))))
    covered = F.aggregate(steps, F.lit(0).cast("bigint"), lambda n, step: n + step)
    return near.select(*own, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def fails_base_rules() -> Column:
    """Too short, or more than half of the words repeat."""
    return ((F.col("n_words") < SHORTEST)
            | (100 * F.col("n_repeat_words") > REPEATED * F.col("n_words")))


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def frequent_lines(documents: DataFrame, *, text: str = "text", host: str = "source",
                   share: float = TEXT_SHARE, fewest: int = FEWEST_TEXTS) -> DataFrame:
    """What each text loses: (host, text_key, removed, depleted).

    `removed` holds the hashes of its lines above the limit, but not those that it
    keeps as the line's one remaining holder. Texts that lose nothing are left out.
    Copies of a text count once, so they don't make its lines frequent. A null host
    is a host of its own; lines without letters are never removed. The limit is
    `share` of the host's texts that have a line, but at least `fewest`.
    """
    line = F.transform(_lines(F.coalesce(F.col(text), F.lit(""))), lambda x: F.struct(
        F.xxhash64(normal_form(x)).alias("line"), F.size(words(x)).alias("n"),
        (normal_form(x) != "").alias("letters")))
    lines = (documents.select(F.coalesce(F.col(host), F.lit("")).alias("host"),
                              _text_key(F.col(text)).alias("text_key"),
                              F.explode(F.array_distinct(line)).alias("l"))
             .select("host", "text_key", "l.*").distinct().checkpoint())
    sizes = (lines.select("host", "text_key").distinct().groupBy("host")
             .agg(F.count(F.lit(1)).alias("host_texts")))
    frequent = (lines.filter("letters").groupBy("host", "line")
                .agg(F.count(F.lit(1)).alias("texts"), F.min("text_key").alias("holder"))
                .filter(F.col("texts") > fewest).join(sizes, "host")
                .filter(F.col("texts") > share * F.col("host_texts")).select("host", "line", "holder"))
    lost = F.col("holder") != F.col("text_key")
    return (lines.join(frequent, ["host", "line"], "left").groupBy("host", "text_key")
            .agg(F.collect_set(F.when(lost, F.col("line"))).alias("removed"),
                 F.sum(F.when(lost, F.col("n"))).alias("lost"), F.sum("n").alias("all"))
            .filter(F.size("removed") > 0)
            .select("host", "text_key", "removed", (F.col("lost") > LOSS * F.col("all")).alias("depleted")))


def judge_documents(documents: DataFrame, *columns: str, text: str = "text",
                    host: str = "source") -> DataFrame:
    """The given columns and measures of every row, with base_failed and kept.

    A document is kept if it passes the base rules and isn't depleted of lines of
    its own. Repeated rows get the same verdict.
    """
    keyed = documents.select(*[F.col(c).alias(f"_own{i}") for i, c in enumerate(columns)],
                             F.col(text).alias("text"), F.coalesce(F.col(host), F.lit("")).alias("host"),
                             _text_key(F.col(text)).alias("text_key"))
    names = [f"_own{i}" for i in range(len(columns))]
    measured = measure(keyed, *names, "host", "text_key")
    lost = frequent_lines(documents, text=text, host=host).select("host", "text_key", "depleted")
    kept = ~fails_base_rules() & ~F.coalesce(F.col("depleted"), F.lit(False))
    return (measured.join(lost, ["host", "text_key"], "left")
            .select(*[F.col(n).alias(c) for n, c in zip(names, columns, strict=True)],
                    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    fails_base_rules().alias("base_failed"), kept.alias("kept")))


def clean_documents(documents: DataFrame, *, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass the rules, without the lines above the limit.

    The columns stay the same; only the text changes.
    """
    keyed = documents.select(F.col(text).alias("text"), F.coalesce(F.col(host), F.lit("")).alias("host"),
                             _text_key(F.col(text)).alias("text_key"))
    # Written down before anything filters by it: a filter moved below the measures repeats them.
    measured = (measure(keyed, "host", "text_key").select("host", "text_key", fails_base_rules().alias("failed"))
                .distinct().checkpoint())
    verdicts = (measured.join(frequent_lines(documents, text=text, host=host), ["host", "text_key"], "left")
                .filter(~F.col("failed") & ~F.coalesce(F.col("depleted"), F.lit(False)))
                .select(F.col("host").alias("_host"), F.col("text_key").alias("_key"),
                        F.col("removed").alias("_removed")))
    kept = documents.join(verdicts, (F.coalesce(F.col(host), F.lit("")) == F.col("_host"))
                          & (_text_key(F.col(text)) == F.col("_key")))
    rest = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda line: ~F.array_contains(
        "_removed", F.xxhash64(normal_form(line)))), "\n")
    return (kept.withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(rest))
            .select(*documents.columns))
