"""How filters on texts interact: what each one removes in every order of applying them.

Each text is checked once against all filters, and only counts per part and combination of failed filters
remain.  A recursive query then extends filter orders letter by letter: it carries the filters applied so far as
bits, and tells for every combination of failed filters whether the new step removes it.  Orders that begin alike
share their first steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fjordlens.operators.materialize import materialize, release

SPACE = r"[\x20\x09-\x0D]+"
LETTERS = "ABCDE"

# One row for each start of an order and combination of failed filters (``failed``, a bit per filter).
ORDERS_SQL = """
WITH RECURSIVE steps(filter_order, step, applied, failed, bit, removed, redundant) AS (
  SELECT '', 0, 0, CAST(id AS INT), 0, false, false FROM range(1 << {count})
  UNION ALL
  SELECT filter_order || letter, step + 1, applied | new, failed, new,
         (failed & new) != 0 AND (failed & applied) = 0, (failed & new) != 0 AND (failed & applied) != 0
  FROM steps JOIN (SELECT substring('{letters}', CAST(id AS INT) + 1, 1) AS letter, CAST(1 << id AS INT) AS new FROM range({count}))
  ON (applied & new) = 0
)
SELECT filter_order AS prefix, step, bit, failed, removed, redundant, (failed & applied) = 0 AS kept, failed = bit AS only_this
FROM steps WHERE step > 0
"""


def text_failures(text: Column) -> Column:
    """Bits 0 to 3: under 50 words, under 65 % different words, over 5 % capitals, and any of ``#$%&*|``."""
    words = F.split(text, SPACE)
    # White space at either end leaves an empty word there.
    empty = (F.element_at(words, 1) == "").cast("int") + ((F.element_at(words, -1) == "") & (F.size(words) > 1)).cast("int")
    count, different = F.size(words) - empty, F.size(F.array_distinct(words)) - (empty > 0).cast("int")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    tests = [count < 50, different * 100 < count * 65, capitals * 100 > F.length(text) * 5, text.rlike(r"[#$%&*|]")]
    return sum((test.cast("int") * (1 << i) for i, test in enumerate(tests[1:], 1)), tests[0].cast("int"))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failed``, the filters that each text fails as bits.

    Bit 4 marks a text that a document with a smaller id has too.  Null texts and sources count as empty.  A row
    without an id repeats nothing, and rows that share an id don't repeat each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    checked = materialize(docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                                      text_failures(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")))
    # The first document of each text is joined by its id, so that a text with many copies isn't gathered in one task.
    first = (checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).dropna()
             .select(F.col("doc_id").alias("first_id"), F.col("digest").alias("first_digest")))
    repeats = F.col("first_id").isNull() & F.col("doc_id").isNotNull()
    return (checked.join(first, (F.col("doc_id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
            .select("doc_id", "part", F.col("failed").bitwiseOR(repeats.cast("int") * 16).alias("failed")))


def filter_orders(spark: SparkSession, letters: str = LETTERS) -> DataFrame:
    """Every start of every order of the filters, with what its last step does to each combination of failed filters."""
    return spark.sql(ORDERS_SQL.format(letters=letters, count=len(letters)))


def audit(cells: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Per part, order and step: the documents kept, removed, removed before, and lost although marked good or toxic.

    ``cells`` has ``part``, ``failed`` and the counts ``docs``, ``good`` and ``toxic``.  ``shapley`` adds up what a
    filter removes over all orders.  The number of rows per part is fixed by the number of filters.
    """
    steps = materialize(filter_orders(cells.sparkSession, letters))

    def total(flag: str, count: str = "docs") -> Column:
        return F.sum(F.when(F.col(flag), F.col(count)).otherwise(0)).cast("long")

    starts = (cells.join(F.broadcast(steps), "failed").groupBy("part", "prefix", "step", "bit")
              .agg(total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
                   total("only_this").alias("unique_fails"), total("removed", "good").alias("good_lost"),
                   total("removed", "toxic").alias("toxic_lost")))
    # Combinations that no document of a part has are missing from ``cells``, but every part has at least one.
    orders = steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    shared = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))).withColumn(
        "prefix", F.substring("filter_order", F.lit(1), F.col("step")))
    every = Window.partitionBy("part", "bit")
    return (starts.join(F.broadcast(shared), ["prefix", "step"])
            .withColumn("shapley", F.sum("removed").over(every))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters over whole texts, by source.

    ``labels`` marks documents as good (``quality`` 1) or ``toxic``; of rows that share an id, any may mark it.
    """
    marked = (labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("marked_id"))
              .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    failed = failed_filters(docs)
    cells = materialize(failed.join(marked, F.col("doc_id") == F.col("marked_id"), "left").groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return audit(cells)
