"""Mixing of sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Budgets above the source's size are first
met by complete epochs; the rest is a fractional selection: every document draws
the key ``u ** (1 / quality)`` (Efraimidis and Spirakis; the logarithm of the key
is an exponential variable scaled by the weight) and documents are taken from the
highest key down until the running total of words meets the budget.

The running total is formed over fixed ranges of the key first, then only inside
the range where the budget runs out, so no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwave.llm.common import BLANK_CLASS, cut, table, with_others_apart
from loadwave.sources.tables import join_small

#: Ranges of the sampling key per source for the first running total.
RANGES = 4096
#: Characters that lower a document's quality weight.
NOISE = "0123456789#$%&*+/<=>@[\\]^_`{|}~"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK_CLASS[1:-1]}]+")), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """Quality weight in thousandths, 100 to 1000: the share of characters that are not digits or symbols."""
    clean = F.length(F.translate(text, NOISE, ""))
    share = F.coalesce(F.try_divide(clean, F.length(text)), F.lit(0.0))
    return F.greatest(F.lit(100), F.round(share * 1000)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: int) -> DataFrame:
    """Word budget per source: the total shared by weight, at most ``max_epochs`` times a source's size.

    What capped sources leave is shared among the others by weight, until none is
    above its cap. In order of cap per weight, the capped sources come first, so
    running sums over the sources (one row each) give the result directly.
    """
    caps = sizes.join(weights, "_source").withColumn("_cap", F.lit(float(max_epochs)) * F.col("source_size"))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    level = (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    capped = F.col("_cap") <= F.col("_level") * F.col("_weight")
    # The level of the first source that is not capped holds for all after it.
    shared = F.first(F.when(~capped, F.col("_level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        caps.withColumn("_level", level)
        .withColumn("_shared", shared)
        .withColumn(
            "target",
            F.when(F.col("_shared").isNull(), F.col("_cap")).otherwise(
                F.least(F.col("_cap"), F.col("_shared") * F.col("_weight"))
            ),
        )
        .select("_source", "source_size", "target")
    )


def source_key(source: Column) -> Column:
    """A key that is never NULL: documents without a source form a source of their own."""
    return F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source))


@with_others_apart("doc_id", "text", "source")
def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` with the number of ``times`` the mix takes each document.

    ``weights`` has ``source`` and ``weight`` (positive), one row per source; a
    source without a row is left out. Added columns: ``size`` (words),
    ``source_size``, ``target`` (the source's budget) and ``times``; columns of
    these names are replaced. A source's taken words differ from its budget by at
    most half a document at the cut. A NULL or blank text has size 0. Draws depend
    on ``doc_id``, text and ``seed`` only, so reruns agree and repeated rows are
    taken together.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    measured = docs.withColumns(
        {"_source": source_key(F.col("source")), "size": word_count(F.col("text")),
         "_quality": quality(F.col("text")), "_draw": draw}
    )
    weights = weights.select(source_key(F.col("source")).alias("_source"), F.col("weight").cast("double").alias("_weight"))
    narrow = cut(measured.select("_source", "size", "_quality", "_draw"))
    sizes = narrow.groupBy("_source").agg(
        F.sum("size").alias("source_size"), F.avg("_quality").alias("_mean_quality")
    )
    # Whole thousandths sum exactly, so the mean and with it every key is the same in each run.
    sizes = cut(sizes)
    targets = source_targets(sizes, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = cut(
        sizes.select("_source", "_mean_quality").join(targets, "_source")
        .withColumn("_epochs", epochs.cast("int"))
        .withColumn("_budget", F.col("target") - F.col("_epochs") * F.col("source_size"))
    )
    key = F.pow("_draw", F.col("_mean_quality") / F.col("_quality"))
    keyed = join_small(narrow, plan.select("_source", "_mean_quality", "_budget"), ["_source"]).select(
        "_source", "size", "_budget", key.alias("_key")
    ).withColumn("_range", F.floor((1 - F.col("_key")) * RANGES).cast("int"))
    running = Window.partitionBy("_source").orderBy("_range")
    ranges = (
        keyed.groupBy("_source", "_range")
        .agg(F.sum("size").alias("_words"), F.first("_budget").alias("_budget"))
        .withColumn("_after", F.sum("_words").over(running))
        .withColumn("_before", F.col("_after") - F.col("_words"))
        .where((F.col("_before") <= F.col("_budget")) & (F.col("_after") > F.col("_budget")))
        .select("_source", "_range", "_before")
    )
    # A document at the cut is taken if its middle lies within the budget.
    by_key = Window.partitionBy("_source").orderBy(F.desc("_key"), "size")
    middle = F.col("_before") + F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    cuts = (
        join_small(keyed, ranges, ["_source", "_range"])
        .withColumn("_middle", middle)
        .groupBy("_source")
        .agg(
            F.min(F.when(F.col("_middle") <= F.col("_budget"), F.col("_key"))).alias("_last_in"),
            F.max("_key").alias("_first"),
        )
        # Nothing of the range fits: the cut lies just above its highest key.
        .select("_source", F.coalesce("_last_in", F.col("_first") + F.lit(1e-16) + F.col("_first") * 1e-15).alias("_cut"))
    )
    plan = cut(plan.join(cuts, "_source", "left").withColumn("_cut", F.coalesce("_cut", F.lit(0.0))))
    plan = plan.withColumn("_cut", F.when(F.col("_budget") > 0, F.col("_cut")).otherwise(2.0))
    return (
        join_small(measured, plan, ["_source"])
        .withColumn("times", F.col("_epochs") + (key >= F.col("_cut")).cast("int"))
        .drop("_source", "_quality", "_draw", "_mean_quality", "_epochs", "_budget", "_cut")
    )


def cycled_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, 3 and again, given to the sources in order of their names, a missing source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().withColumn(
        "weight", F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document, beside its source's size and budget."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times"
    )
