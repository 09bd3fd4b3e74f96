"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equal token counts.  Slot ``i`` takes the point
``frac(i * golden ratio)``, and the source into whose share of the interval from 0 to
1 that point falls.  Such points spread so evenly that every stretch of the mix, not
just the whole, has nearly the wanted shares.  Each source's documents are laid end to
end in a shuffled order and cut into blocks of the same token count; its ``k``-th slot
takes its ``k``-th block.  A source that needs more than it has starts over.

Everything is DataFrame work.  Positions in a source and ranks of slots come from sums
per small bucket plus a running sum within the bucket, so a source that holds most of
the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordlens.operators.materialize import materialize, release

GOLDEN = "0.618033988749894848204586834365638"  # fractional part of the golden ratio
BUCKETS = 1 << 14
MAX_EPOCHS = 3


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Token targets that add up to what all sources hold together.

    ``sources`` has one row per source: ``source_no``, ``source_size`` and ``weight``.
    Shares follow the weights, but no target exceeds ``max_epochs`` times its source; the
    excess goes to the others by weight.  Sources reach their limit in order of limit per
    weight.  If the first ``k`` are taken to be at theirs, what is left gives the others a share
    per weight; the largest such share over all ``k`` is the fair one.
    """
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy().orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (sources.withColumn("limit", F.col("source_size") * max_epochs)
              .withColumn("left", F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
              .withColumn("unit", F.col("left") / F.sum("weight").over(after)))
    return (shared.withColumn("unit", F.max("unit").over(whole))
            .select("source_no", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("unit") * F.col("weight")).alias("target")))


def schedule(targets: DataFrame, block_tokens: int, tasks: int) -> DataFrame:
    """Slots of the mix: ``slot``, ``source_no``, ``block``, the block's number within its source, and ``length``.

    A source gets as many blocks as its target needs, the last one shortened to fit.  The points give each
    source its number of slots but for a few; missing ones come at the end, and surplus ones are dropped.
    """
    running = Window.orderBy("source_no")
    total = Window.partitionBy()
    shares = (targets.where("target >= 0.5").withColumn("tokens", F.round("target").cast("long"))
              .withColumn("blocks", F.ceil(F.col("tokens") / block_tokens).cast("long"))
              .withColumn("upper", F.sum("blocks").over(running) / F.sum("blocks").over(total))
              .withColumn("lower", F.coalesce(F.lag("upper").over(running), F.lit(0.0)))
              .select("source_no", "tokens", "blocks", "lower", "upper"))
    shares = materialize(shares)
    slots = shares.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    spark = targets.sparkSession
    # Points are grouped by thousandths, and so are shares, to join on a key instead of testing every share.
    def cell(point: Column) -> Column:
        return F.least(F.floor(point * 1024), F.lit(1023)).cast("int")

    points = (spark.range(0, slots, numPartitions=max(1, min(tasks, slots // 10_000)))
              .withColumn("point", ((F.col("id") * F.lit(GOLDEN).cast("decimal(18,17)")) % 1).cast("double"))
              .withColumn("cell", cell(F.col("point"))))
    spans = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("lower")), cell(F.col("upper")))))
    placed = (points.join(spans, "cell").where("point >= lower and point < upper")
              .select(F.col("id").alias("slot"), "source_no", F.shiftright("id", 12).alias("stretch")))
    placed = materialize(placed)
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (placed.groupBy("source_no", "stretch").count()
                 .withColumn("earlier", F.coalesce(F.sum("count").over(earlier), F.lit(0))))
    ranked = (placed.withColumn("local", F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot")))
              .join(stretches, ["source_no", "stretch"])
              .select("slot", "source_no", (F.col("earlier") + F.col("local") - 1).alias("block")))
    reached = placed.groupBy("source_no").agg(F.count("*").alias("reached"))
    missing = (shares.join(reached, "source_no", "left").withColumn("reached", F.coalesce("reached", F.lit(0)))
               .where("reached < blocks")
               .select("source_no", F.explode(F.sequence("reached", F.col("blocks") - 1)).alias("block"))
               .select((F.lit(slots) + F.xxhash64("source_no", "block").bitwiseAND((1 << 40) - 1)).alias("slot"),
                       "source_no", "block"))
    return (ranked.unionByName(missing).join(shares, "source_no").where("block < blocks")
            .select("slot", "source_no", "block",
                    F.least(F.lit(block_tokens), F.col("tokens") - F.col("block") * block_tokens).alias("length")))


def mix(sized: DataFrame, targets: DataFrame, block_tokens: int = 4096, max_epochs: int = MAX_EPOCHS,
        seed: int = 0) -> DataFrame:
    """The mix as pieces of documents, in the order of ``slot`` and ``place``.

    ``sized`` has ``doc_id``, ``source_no`` and ``size``; ``targets`` comes from ``source_targets``.
    Each piece has ``slot``, ``place`` (its first token's position in the source's repeated stream), ``epoch`` (how
    often the source was used up before), ``doc_id``, ``start`` (its first token in the document) and ``length``.  Documents without tokens
    and null ids' positions follow the same rules; the former yield no piece.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BUCKETS))
    rows = sized.where("size > 0").select("doc_id", "source_no", "size", bucket.alias("bucket"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("held"))
               .withColumn("earlier", F.coalesce(F.sum("held").over(earlier), F.lit(0))).drop("held"))
    within = (Window.partitionBy("source_no", "bucket").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    laid = (rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(buckets, ["source_no", "bucket"]).join(targets, "source_no")
            .withColumn("first", F.col("earlier") + F.col("before"))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
            .withColumn("first", F.col("first") + F.col("epoch") * F.col("source_size"))
            .where("first < round(target)")
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block_tokens),
                                                      F.floor((F.col("first") + F.col("size") - 1) / block_tokens)))))
    tasks = sized.sparkSession.sparkContext.defaultParallelism * 4
    start = F.greatest("first", F.col("block") * block_tokens)
    end = F.least(F.col("first") + F.col("size"), F.col("block") * block_tokens + F.col("length"))
    return (laid.join(schedule(targets, block_tokens, tasks), ["source_no", "block"])
            .where(end > start)
            .select("slot", start.alias("place"), "epoch", "doc_id", (start - F.col("first")).alias("start"),
                    (end - start).alias("length")))


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _first_words(text: Column, count: Column) -> Column:
    """The text up to the white space after its first ``count`` words."""
    space = r"[\x20\x09-\x0D]+"
    rest = F.element_at(F.split(F.concat(text, F.lit(" ")), space, count + 1 + text.rlike("^" + space).cast("int")), -1)
    return F.substring(text, F.lit(1), F.length(text) + 1 - F.length(rest))


def mix_documents(docs: DataFrame, block_tokens: int = 4096, seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 and so on in turn.

    Sources come in the order of their code points with null last, and one word is one token.  Returns one row per input
    row: ``doc_id``, ``size``, ``source_size``, ``target`` (both of its source), ``taken`` and ``slots``, the slots of the
    schedule at which the mix begins the document for the first, second and third time (null if it doesn't).  Rows
    that repeat an id share what the mix takes of it by size.
    """
    sized = materialize(docs.select("doc_id", "source", _words(F.col("text")).alias("size")))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", (F.col("source_no") - 1) % 3 + 1))
    sources = materialize(sources)
    targets = materialize(source_targets(sources))
    numbered = sized.join(sources.select("source", "source_no"), sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "source_no", "size")
    numbered = materialize(numbered)
    release(sized)
    pieces = mix(numbered, targets, block_tokens, seed=seed)
    slots = F.array(*(F.min(F.when(F.col("epoch") == epoch, F.col("slot"))) for epoch in range(MAX_EPOCHS)))
    taken = (numbered.select("doc_id", F.col("size").alias("held"), F.lit(0).alias("length"))
             .unionByName(pieces.select("doc_id", F.lit(0).alias("held"), "length", "epoch", "slot"), allowMissingColumns=True)
             .groupBy("doc_id").agg(F.sum("held").alias("held"), F.sum("length").alias("all_taken"), slots.alias("slots"))
             .withColumnRenamed("doc_id", "taken_id"))
    part = F.when(F.col("size") == F.col("held"), F.col("all_taken")).otherwise(
        F.floor(F.col("all_taken") * F.col("size") / F.col("held")))
    return (numbered.join(targets, "source_no").join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")))
            .select("doc_id", "size", "source_size", "target", part.cast("long").alias("taken"), "slots"))


def repeat_documents(docs: DataFrame, block_tokens: int = 4096, seed: int = 0) -> DataFrame:
    """The documents as often as the mix takes them, in the order of its schedule and with their columns unchanged.

    Of the last document that a source reaches, the mix takes only the first words.  That copy has just these as its
    ``text``, and their length as ``n_chars`` if there is such a column.  Documents without words carry nothing to mix and go.
    """
    mixed = (mix_documents(docs, block_tokens, seed).groupBy(F.col("doc_id").alias("mixed_id"))
             .agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"), F.min("slots").alias("slots")).where("taken > 0"))
    text, over = F.col("row.text"), F.col("taken") % F.col("size")
    # Rows that share an id share the last part by their size.
    part = F.when(over > 0, F.round(over * _words(text) / F.col("size")).cast("int")).otherwise(0)
    copies = (docs.select("doc_id", F.struct("*").alias("row")).join(mixed, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
              .select("row", F.floor(F.col("taken") / F.col("size")).cast("int").alias("whole"), part.alias("part"), "slots")
              .withColumn("last", F.col("whole") + (F.col("part") > 0).cast("int")).where("last > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), "last"))))
    cut = F.when(F.col("copy") > F.col("whole"), _first_words(text, F.col("part"))).otherwise(text)
    result = copies.select(F.col("row").withField("text", cut).alias("row"), (F.col("copy") > F.col("whole")).alias("is_part"),
                           F.get("slots", F.col("copy") - 1).alias("slot"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("is_part"), F.length("row.text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
        result = result.withColumn("row", F.col("row").withField("n_chars", length))
    return result.sort("slot").select("row.*")
