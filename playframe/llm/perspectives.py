"""Render dialogues once for every participant, who then speaks as the assistant.

In each rendering one participant's turns are the assistant's and carry the training mask;
everybody else is a user with a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playframe.llm.storage import persisted

TURNS_PER_PART = 100
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Text that cannot open or close a turn by itself."""
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|im_"), F.lit("< |im_"))


def perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """``conv_id, assistant, part, n_turns, text, mask`` for every participant of every dialogue.

    ``text`` is the dialogue as ``assistant`` sees it and ``mask`` the characters to learn, as
    ``start`` (from 0) and ``length``.  Dialogues over ``turns_per_part`` turns come in numbered
    parts which together hold every turn, so no task needs a whole long dialogue.  The system
    turns that open a dialogue head every later part again; ``n_turns`` does not count them there.

    Turns stand in order of ``turn``, ties by speaker and text, and repeated rows are repeated
    turns.  System turns are instructions: they show in every rendering but are nobody's
    perspective.  A null speaker is the speaker "unknown", a null text is empty, and turns with a
    null ``conv_id`` form one dialogue.  Other columns are not read.
    """
    rows = turns.select("conv_id", "turn", F.coalesce(_plain(F.when(F.col("role").isNotNull(), F.col("role"))), F.lit("")).alias("speaker"), _plain(F.col("text")).alias("text"))
    rows = rows.withColumn("speaker", F.when(F.trim("speaker") == "", "unknown").otherwise(F.regexp_replace("speaker", r"\s+", "_")))
    order = ["conv_id", "turn", "speaker", "text"]
    # After the sort the id holds the partition and, in its lower 33 bits, the row within it.
    placed = persisted(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "perspectives")
    placed = placed.withColumn("block", F.shiftright("id", 33)).withColumn("row", F.col("id").bitwiseAND((1 << 33) - 1))
    # One row per partition, so this window is small however many turns there are.
    so_far = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("block").agg(F.count("*").alias("n")).select("block", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("base"))
    ranked = placed.join(F.broadcast(bases), "block").withColumn("rank", F.col("base") + F.col("row"))
    first = ranked.groupBy(F.col("conv_id").alias("dialogue")).agg(F.min("rank").alias("first"), F.count("*").alias("total"))
    numbered = ranked.join(first, F.col("conv_id").eqNullSafe(F.col("dialogue"))).withColumn("place", F.col("rank") - F.col("first"))
    parts = numbered.groupBy("conv_id", F.floor(F.col("place") / turns_per_part).cast("int").alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("place", "speaker", "text"))).alias("turns")
    )
    # System turns with nothing but system turns before them; only dialogues of several parts need them again.
    early = numbered.where((F.col("speaker") == SYSTEM) & (F.col("place") < turns_per_part) & (F.col("total") > turns_per_part))
    opening = early.groupBy(F.col("conv_id").alias("long_dialogue")).agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "text"))).alias("opening"))
    opening = opening.withColumn("opening", F.filter("opening", lambda t, i: t["place"] == i))
    parts = parts.join(opening, F.col("conv_id").eqNullSafe(F.col("long_dialogue")) & (F.col("part") > 0), "left").select(
        "conv_id", "part", F.size("turns").alias("n_turns"), F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat("opening", "turns")).alias("turns")
    )
    people = placed.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("dialogue"), F.col("speaker").alias("assistant")).distinct()

    learned = lambda t: t["speaker"] == F.col("assistant")
    head = lambda t: F.concat(
        F.lit(OPEN),
        F.when(learned(t), "assistant\n").when(t["speaker"] == SYSTEM, "system\n").otherwise(F.concat(F.lit("user name="), t["speaker"], F.lit("\n"))),
    )
    shown = parts.join(people, F.col("conv_id").eqNullSafe(F.col("dialogue"))).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(learned(t).alias("learn"), head(t).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body")))
    )
    size = lambda t: F.length(t["head"]) + F.length(t["body"])
    before = lambda i: F.aggregate(F.slice("turns", 1, i), F.lit(0), lambda n, t: n + size(t))
    spans = F.transform("turns", lambda t, i: F.struct(t["learn"].alias("learn"), (before(i) + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length")))
    return shown.select(
        "conv_id",
        "assistant",
        "part",
        "n_turns",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("mask"),
    )
