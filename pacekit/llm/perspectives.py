"""Turn a dialogue into one training example per participant.

In each participant's example, that speaker is the assistant and everyone else a
named user. Only the assistant's own words are trained on. System turns set the
scene for all and belong to no participant. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def rotate_perspectives(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text") -> DataFrame:
    """(conversation, speaker, n_turns, n_trained, text, segments), one row per participant.

    `segments` cuts `text` into consecutive pieces with a flag that says whether to
    train on them; n_trained counts the characters that are. Turns are ordered by
    number, then speaker and text. Repeated rows are one turn, a null text is an
    empty turn, and a null speaker is called `unknown`. A row without a
    conversation is a dialogue of its own. A dialogue of system turns only has no
    participant and gives no row.
    """
    rows = turns.select(
        F.col(conversation).alias("conv"), F.struct(
            F.col(turn).alias("turn"), F.coalesce(F.col(speaker), F.lit("unknown")).alias("who"),
            F.coalesce(F.col(text), F.lit("")).alias("said")).alias("t"))
    lone = F.when(F.col("conv").isNull(), F.xxhash64("t"))
    dialogues = (rows.groupBy("conv", lone.alias("lone"))
                 .agg(F.sort_array(F.collect_set("t")).alias("turns")))
    people = F.filter(F.array_distinct(F.col("turns.who")), lambda who: who != SYSTEM)
    seen = dialogues.select("conv", "turns", F.explode(people).alias("own"))

    def render(t):
        own, system = t["who"] == F.col("own"), t["who"] == SYSTEM
        head = (F.when(own, "assistant\n").when(system, SYSTEM + "\n")
                .otherwise(F.concat(F.lit("user name="), t["who"], F.lit("\n"))))
        return F.array(F.struct(F.concat(F.lit(START), head).alias("text"), F.lit(False).alias("train")),
                       F.struct(F.concat(t["said"], F.lit(END)).alias("text"), own.alias("train")))

    rendered = seen.withColumn("segments", F.flatten(F.transform("turns", render)))
    trained = F.aggregate("segments", F.lit(0).cast("bigint"),
                          lambda n, s: n + F.when(s["train"], F.length(s["text"])).otherwise(0))
    return rendered.select(
        F.col("conv").alias(conversation), F.col("own").alias("speaker"),
        F.size("turns").cast("bigint").alias("n_turns"), trained.alias("n_trained"),
        F.array_join(F.col("segments.text"), "").alias("text"), "segments")
