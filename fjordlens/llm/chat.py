"""Training dialogues from every participant's perspective.

A conversation of several speakers is rendered once for each of them.  That speaker's
turns become the assistant's and are trained on; all others speak as named users.
System turns stay what they are and have no perspective.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordlens.operators.materialize import materialize, release

SYSTEM = "system"
PART_TURNS = 256


def _escaped(text: Column) -> Column:
    """Text in which no marker can occur: every ``<|`` gets another bar, which reading takes away again."""
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|"), F.lit("<||"))


def _parts(rows: DataFrame, part_turns: int) -> DataFrame:
    """Runs of ``part_turns`` turns in the order of turn, role and text, with their speakers and latest system turn.

    Rows are sorted in ranges that may split a conversation.  A row's place is its place within the range
    plus the conversation's rows in earlier ranges, so even one very long conversation is spread over tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
                       .withColumn("range", F.shiftright("row", 33)))
    earlier = Window.partitionBy("id").orderBy("id_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col("conv_id").alias("id"), F.col("range").alias("id_range"))
              .agg(F.min("row").alias("first"), F.count("*").alias("rows"))
              .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
    placed = (rows.join(starts, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("range") == F.col("id_range")))
              .select("conv_id", "role", F.struct((F.col("before") + F.col("row") - F.col("first")).alias("place"), "role", "text").alias("turn")))
    is_system = F.col("role") == SYSTEM
    parts = materialize(placed.groupBy("conv_id", F.floor(F.col("turn.place") / part_turns).alias("part")).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), F.max(F.when(is_system, F.col("turn"))).alias("system"),
        F.collect_set(F.when(~is_system, F.col("role"))).alias("speakers")))
    release(rows)
    return parts


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render conversations (``conv_id``, ``turn``, ``role``, ``text``) for each speaker, named by ``role``.

    Returns ``conv_id``, ``part``, ``perspective``, ``text``, ``repeated`` and ``trained``: the character spans
    (``start``, ``end``) of the text that count for training, each a turn of that speaker with its end marker.

    A long conversation comes in parts of ``part_turns`` consecutive turns, numbered from 0, so no task holds a whole one.
    Every part is rendered for all speakers of the conversation and opens with the latest system turn of the parts
    before it.  Without the first ``repeated`` characters, which hold that turn, a speaker's parts join to the whole dialogue.

    Exact repeats of a numbered turn count once; different turns with one number follow each other by role and text.
    Turns without a number come first, each as often as it occurs.  A null role is ``unknown``, a null text is empty,
    and rows without ``conv_id`` form one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    numbered = F.col("turn").isNotNull()
    parts = _parts(rows.where(numbered).distinct().unionByName(rows.where(~numbered)), part_turns)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    speakers = parts.select(F.col("conv_id").alias("id"), F.explode("speakers").alias("perspective")).distinct()
    wanted = (parts.select("conv_id", "part", F.last("system", ignorenulls=True).over(earlier).alias("opening"))
              .join(speakers, F.col("conv_id").eqNullSafe(F.col("id")))
              .select("id", F.col("part").alias("id_part"), "opening", "perspective"))
    views = (parts.join(wanted, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("id_part")))
             .withColumn("turns", F.concat(F.array_compact(F.array("opening")), "turns")))

    def message(turn: Column) -> Column:
        own = turn["role"] == F.col("perspective")
        head = (F.when(own, "<|start|>assistant\n").when(turn["role"] == SYSTEM, "<|start|>system\n")
                .otherwise(F.concat(F.lit("<|start|>user "), _escaped(turn["role"]), F.lit("\n"))))
        return F.struct(head.alias("head"), F.concat(_escaped(turn["text"]), F.lit("<|end|>\n")).alias("body"), own.alias("own"))

    def add_span(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["head"])
        end = start + F.length(item["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(item["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    rendered = views.withColumn("messages", F.transform("turns", message))
    first = F.col("messages")[0]
    repeated = F.when(F.col("opening").isNotNull(), F.length(first["head"]) + F.length(first["body"])).otherwise(0)
    return rendered.select(
        "conv_id", "part", "perspective",
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        repeated.alias("repeated"), F.aggregate("messages", nothing, add_span, lambda state: state["spans"]).alias("trained"))
