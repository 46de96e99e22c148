"""Removal of lines that many documents share, such as licence notes and page furniture.

Lines are exploded, normalised and hashed; the number of distinct documents per
hash decides which lines are common; documents are put together again from the
lines that stay, in their order. Only hashes, ids and line numbers are shuffled
for the search, and each text moves once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwave.llm.common import BLANKS, cut, let, lower_ascii, table, with_others_apart
from loadwave.sources.tables import join_small


@with_others_apart("doc_id", "text")
def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with common lines removed from ``text``.

    Lines are compared without blanks at their ends and with A-Z in lower case.
    One with at least ``min_chars`` characters found in at least ``min_docs``
    documents stays only in the document with the largest ``doc_id`` holding it.

    Every row comes back with all its columns, the new ``text`` and the counts
    ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced.
    A NULL text counts as one empty line and stays NULL. Rows sharing a
    ``doc_id`` count as one document. Rows without a ``doc_id`` are not counted
    and keep all lines.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    key = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    found = (
        docs.where(F.col("doc_id").isNotNull() & (F.length("text") >= min_chars))
        .select("doc_id", F.xxhash64("text").alias("tag"), F.posexplode(lines).alias("at", "line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", "tag", "at", key.alias("key"))
        .where(F.length("key") >= min_chars)
        # Two independently seeded hashes: 128 bits keep different lines apart at any corpus size.
        .select("doc_id", "tag", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    # Stored first, so that the rows of a very common line can be spread over tasks when they meet it.
    common = cut(
        found.select("h1", "h2", "doc_id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    dropped = (
        join_small(found, common, ["h1", "h2"])
        .where(F.col("doc_id") < F.col("keeper"))
        .groupBy(F.col("doc_id").alias("_drop_id"), F.col("tag").alias("_drop_tag"))
        .agg(F.collect_set("at").alias("_drop_at"))
    )
    same = (docs["doc_id"] == F.col("_drop_id")) & (F.xxhash64(docs["text"]) == F.col("_drop_tag"))
    left = let(
        lines,
        lambda all_lines: F.concat_ws(
            "\n",
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_drop_at")),
                lambda at: F.get(all_lines, at),
            ),
        ),
    )
    hit = F.col("_drop_at").isNotNull()
    return (
        docs.join(dropped, same, "left")
        .withColumns(
            {
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": F.when(hit, F.size("_drop_at")).otherwise(0).cast("long"),
                "text": F.when(hit, left).otherwise(F.col("text")),
            }
        )
        .drop("_drop_id", "_drop_tag", "_drop_at")
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, with a digest of the text that stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
