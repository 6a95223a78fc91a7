"""Secrets in texts, and credentials whose parts are only telling together.

Some parts of a credential stand out by themselves: an assigned password, an access key
id, a long hexadecimal key. Others are weak: a user name, a random-looking word or an
address is harmless until its counterpart stands near it. Every part is an interval of
code points. Weak parts are reported when an interval join finds a complementary part
within `reach` code points of theirs, in the same text:

- a user or client id next to any secret, and a random-looking word next to any id;
- an address next to a secret that is reported itself.

The texts are searched in one pass that keeps only the places found. All later steps work
on those: a running sum turns gaps into places, and the join compares intervals by the
bins of `reach` code points that they touch, so a text with very many parts is spread
over many keys and no part meets all others of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekit.session import new_work_dir

REACH = 300
# A long key or id is matched by its least length at once; an assigned value is measured
# afterwards, because a short one still uses up the text that it covers.
ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_LENGTH = 8
BASE = [("assign", ASSIGNED), ("access", r"AKIA[A-Z0-9]{12,}"), ("hex", r"[0-9a-f]{32,}")]
WEAK = [
    ("user", r"""(?i:user(?:_?name)?|login|(?:client|account|access_key)_?id)["']?\x20*[:=]\x20*["']?"""
             r"""[A-Za-z0-9@._+-]{3,}"""),
    ("key", r"[A-Za-z0-9+/_-]{20,}"),
    ("address", r"""[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\x00-\x20"'<>]+"""),
]
RANDOM_LOOKING = r"^(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=[^0-9]*[0-9])"
KINDS = [kind for kind, _ in BASE + WEAK]
IDS, SECRETS = ["access", "user"], ["assign", "hex", "key"]


def _found(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern in order: the length before each since the last, its own, and if it counts."""
    between = F.split(text, pattern, -1)
    if kind == "assign":
        value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
        counts = lambda match, i: F.length(F.get(value, i)) >= ASSIGNED_LENGTH
    elif kind == "key":
        counts = lambda match, i: match.rlike(RANDOM_LOOKING)
    else:
        counts = lambda match, i: F.lit(True)
    matches = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda match, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("number"),
            F.length(F.get(between, i)).alias("gap"), F.length(match).alias("length"),
            counts(match, i).alias("counts")))
    return F.when(text.rlike(pattern), matches)


def _places(rows: DataFrame) -> DataFrame:
    """(row, kind, start, end) of every part, its end exclusive, in code points."""
    each = rows.filter(F.size("parts") > 0).select("row", F.inline("parts"))
    order = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(order)
    return (each.withColumn("end", end).filter("counts")
            .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def _of(places: DataFrame, kinds: list[str]) -> DataFrame:
    return places.filter(F.col("kind").isin([KINDS.index(kind) for kind in kinds]))


def near(parts: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """The parts that have one of `others` within `reach` code points, each once."""
    def bins(start, end):
        return F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))

    left = parts.withColumn("bin", bins(F.col("start") - reach, F.col("end") + reach))
    right = others.select(F.col("row").alias("_row"), F.col("start").alias("_start"), F.col("end").alias("_end"),
                          bins(F.col("start"), F.col("end")).alias("_bin"))
    close = ((F.col("row") == F.col("_row")) & (F.col("bin") == F.col("_bin"))
             & (F.col("start") - reach <= F.col("_end")) & (F.col("_start") <= F.col("end") + reach))
    return left.join(right, close, "left_semi").drop("bin").distinct()


def link_parts(places: DataFrame, reach: int = REACH) -> DataFrame:
    """Places to report: all that stand out by themselves, and weak ones with a counterpart."""
    strong = _of(places, [kind for kind, _ in BASE])
    linked = (near(_of(places, ["user"]), _of(places, SECRETS), reach)
              .unionByName(near(_of(places, ["key"]), _of(places, IDS), reach)))
    reported = strong.unionByName(linked)
    return reported.unionByName(near(_of(places, ["address"]), _of(reported, SECRETS), reach))


def _written(places: Column) -> Column:
    """kind:start:end of every place, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(places, lambda p: F.concat_ws(
        ":", F.get(names, p["kind"]), p["start"].cast("string"), p["end"].cast("string"))), ",")


def find_credentials(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     reach: int = REACH) -> DataFrame:
    """(id, places): every document with the places to report, by start and then by kind.

    `places` is an array of (start, kind, end), where `kind` numbers KINDS. A null or empty
    text has none. Every row is judged by itself, so repeated rows and ids give repeated
    results, and a null id is kept. An empty table gives an empty result; other columns are
    ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = F.concat(*[F.coalesce(_found(text, kind, pattern), F.array()) for kind, pattern in BASE + WEAK])
    path = f"{new_work_dir(spark, 'credentials')}/parts"
    (documents.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                      found.alias("parts")).write.parquet(path))
    rows = spark.read.parquet(path)
    reported = (link_parts(_places(rows), reach).groupBy("row")
                .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("places")))
    return (rows.select("id", "row").join(reported, "row", "left")
            .select(F.col("id").alias(id_column), F.coalesce("places", F.array()).alias("places")))


def report_credentials(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       reach: int = REACH) -> DataFrame:
    """Counts of the parts that stand out by themselves, a digest of their places, and all places as text."""
    found = find_credentials(documents, id_column, text_column, reach)
    base = F.filter("places", lambda p: p["kind"] < len(BASE))

    def count(kind):
        return F.size(F.filter("places", lambda p: p["kind"] == KINDS.index(kind))).cast("bigint")

    return found.select(
        id_column, *[count(kind).alias(f"n_{kind}") for kind, _ in BASE],
        F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(F.col("places")).alias("spans"))
