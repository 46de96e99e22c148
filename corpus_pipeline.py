"""From raw documents to packed token sequences for training.

``STAGES`` names the steps in order. Each is a function of (spark, docs, data_dir)
that works on all documents its predecessor kept and returns them with the columns
of ``docs``; the last one returns packed pieces. ``run`` applies them to the
``documents`` table, keeping each result as Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwave.llm.common import table
from loadwave.llm.common_lines import drop_common_lines
from loadwave.llm.language import identify_languages, train_language_model
from loadwave.llm.mixing import cycled_weights, mix_sources
from loadwave.llm.near_duplicates import near_duplicates
from loadwave.llm.packing import pack, tokenize_pieces
from loadwave.sources.tables import join_small, shared_dir

#: Columns the stages work with; all others travel in one struct, so their names can't clash.
USED = ("doc_id", "text", "lang", "source")


def _packed(docs: DataFrame) -> DataFrame:
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    used = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in USED]
    return docs.select(*used, F.struct(*rest).alias("_rest") if rest else F.lit(None).alias("_rest"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col(c) if c in USED else F.col("_rest")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters and those the classifier rejects go.

    The classifier learns from the labelled documents among ``docs``. If none is labelled, all documents stay.
    """
    model = train_language_model(_packed(docs))
    if model is None:
        return docs
    return _unpacked(identify_languages(_packed(docs), model).where("lang_sure"), docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; ``n_chars`` follows the text."""
    out = _unpacked(drop_common_lines(_packed(docs)), docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of it; rows without a ``doc_id`` stay."""
    copies = near_duplicates(docs.select("doc_id", "text")).where(~F.col("kept")).select("doc_id").distinct()
    left = join_small(docs, copies, ["doc_id"], "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_sources(_packed(docs), cycled_weights(_packed(docs)))
    return _unpacked(mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("times").cast("int")))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048 tokens."""
    return pack(tokenize_pieces(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("common lines", remove_common_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixture", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
