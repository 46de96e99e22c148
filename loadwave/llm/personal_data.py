"""Personal data in texts: known formats, and identifiers found by the company they keep.

Strict patterns find e-mail and IP addresses, payment cards and phone numbers.
These are seeds: the words before them become lexical patterns ("reach me at"),
patterns and identifier-like tokens form a graph, and scores pass between the two
sides a few times. Tokens that follow a pattern of high confidence are reported
too, under the pattern's kind, although no format knows them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwave.llm.common import cut, let, lower_ascii, table

_LOCAL = r"[A-Za-z0-9._%+-]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: Kind and pattern, in report order. Possessive repeats and anchored starts keep long texts linear;
#: they match the same spans as plain leftmost repeats.
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match of the kind has.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Tokens with a digit or an at sign may be identifiers.
TOKEN = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++"
#: Matches of a text that are gathered in one list before lists are joined.
BLOCK = 256
SPAN = "array<struct<kind:string,start:int,end:int,value:string,context:string>>"


def located(text: Column, pattern: str, kind: str | None, context: bool = False) -> Column:
    """All matches with their places in characters, from the texts between and in the matches.

    With ``context``, each has the two words before it and, after a line break, the word before it
    if that is the first of its line. Earlier matches in a row count as one word, ``0``, which no gap holds.
    """
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))

    def place(p: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            gap, hit = F.get(p["gaps"], i), F.get(p["hits"], i)
            start = acc["at"] + F.length(gap)
            before = F.right(F.concat(acc["before"], lower_ascii(F.right(gap, F.lit(60)))), F.lit(60)) if context else F.lit("")
            two = F.regexp_replace(F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1), r"\s+", " ")
            words = F.concat(two, F.lit("\n"), F.regexp_extract(before, r"\n[^\S\n]*(\S+)\s*$", 1)) if context else F.lit("")
            after = F.when(before.rlike(r"0[^\S\n]*$"), before).otherwise(F.concat(before, F.lit("0"))) if context else F.lit("")
            span = F.struct(F.lit(kind).cast("string").alias("kind"), start.alias("start"),
                            (start + F.length(hit)).alias("end"), hit.alias("value"), words.alias("context"))
            return F.struct((start + F.length(hit)).alias("at"), F.concat(acc["out"], F.array(span)).alias("out"),
                            after.alias("before"))

        # Matches are gathered in blocks, as every step copies the list it adds to.
        none = F.array().cast(SPAN)
        state = lambda at, out, before: F.struct(at.alias("at"), out.alias("out"), before.alias("before"))
        last = F.size(p["hits"]) - 1

        def block(blocks: Column, first: Column) -> Column:
            before = F.element_at(blocks, -1)
            steps = F.sequence(first, F.least(first + (BLOCK - 1), last))
            return F.concat(blocks, F.array(F.aggregate(steps, state(before["at"], none, before["before"]), step)))

        blocks = F.aggregate(F.sequence(F.lit(0), last, F.lit(BLOCK)), F.array(state(F.lit(0), none, F.lit("\n"))), block)
        return F.when(last < 0, none).otherwise(F.flatten(F.transform(blocks, lambda b: b["out"])))

    return let(parts, place)


def luhn(value: Column) -> Column:
    """Whether the digits in ``value`` pass the Luhn check."""

    def total(digits: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            d = F.substring(digits, i + 1, F.lit(1)).cast("int") * (F.lit(1) + i % 2)
            return acc + F.when(d > 9, d - 9).otherwise(d)

        return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)

    return let(F.reverse(F.regexp_replace(value, "[^0-9]", "")), total) % 10 == 0


def valid(kind: str, span: Column) -> Column:
    value = span["value"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": digits.between(16, 19) & luhn(value),
        "phone": digits.between(8, 15),
    }[kind]


def known_formats(text: Column) -> Column:
    """Spans of all kinds in ``FORMATS``, by kind as listed there, then by start."""
    none = F.array().cast(SPAN)
    return F.concat(*[
        F.when(
            text.rlike(pattern) if kind not in NEEDS else F.contains(text, F.lit(NEEDS[kind])),
            F.filter(located(text, pattern, kind), partial(valid, kind)),
        ).otherwise(none)
        for kind, pattern in FORMATS.items()
    ])


def score_patterns(seen: DataFrame, rounds: int, least_seeds: int, least_score: float) -> DataFrame:
    """Contexts that announce a kind of identifier: ``context``, ``kind`` and ``score``.

    ``seen`` has one row per occurrence: ``context``, ``value`` and, for seeds,
    ``kind``. A pattern's score is the mean score of the distinct values after it,
    a value's the best score among its patterns; seeds keep score 1.
    """
    links = cut(seen.groupBy("context", "value").agg(F.min("kind").alias("seed")))
    sizes = links.groupBy("context").agg(F.count("*").alias("n"))
    seeds = links.where("seed is not null").groupBy("value").agg(F.min("seed").alias("kind")).withColumn("score", F.lit(1.0))
    values, patterns = seeds, None
    for _ in range(rounds):
        patterns = cut(
            links.join(values, "value").groupBy("context", "kind")
            .agg(F.sum("score").alias("sum"), F.count_if(F.col("seed").isNotNull()).alias("n_seeds"))
            .where(F.col("n_seeds") >= least_seeds)
            .join(sizes, "context")
            .select("context", "kind", (F.col("sum") / F.col("n")).alias("score"))
            .where(F.col("score") >= least_score)
        )
        found = links.where("seed is null").join(patterns, "context").groupBy("value").agg(
            F.max_by("kind", "score").alias("kind"), F.max("score").alias("score"))
        values = seeds.unionByName(found.join(seeds, "value", "left_anti"))
    return patterns


def find_personal_data(
    docs: DataFrame, rounds: int = 2, least_seeds: int = 5, least_score: float = 0.6
) -> DataFrame:
    """Per row of ``docs``: doc_id, ``known`` (spans of the strict formats) and ``learned`` (spans found by context).

    A span has kind, start, end (in characters, end exclusive) and value. A
    pattern is the two words before a token, or the only one before it on its
    line; identifiers among them are all one word. It counts once at least
    ``least_seeds`` different seeds follow it and its score reaches
    ``least_score``. A NULL text is empty and has no spans. Every row comes back,
    repeated rows with equal spans; columns other than doc_id and text are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut(
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.xxhash64("text").alias("tag"), known_formats(F.col("text")).alias("known"),
                located(F.col("text"), TOKEN, None, context=True).alias("tokens"))
    )
    spans = [rows.select("doc_id", "tag", F.lit(is_token).alias("is_token"), F.explode(c).alias("t")) for c, is_token in (("known", 0), ("tokens", 1))]
    rank = F.array_position(F.array(*map(F.lit, FORMATS)), F.col("t.kind"))
    in_text = Window.partitionBy("doc_id", "tag")
    so_far = in_text.orderBy("t.start", "is_token", F.desc(rank)).rowsBetween(Window.unboundedPreceding, 0)
    from_end = in_text.orderBy(F.desc("t.start"), F.desc("is_token")).rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("is_token") == 0, F.col("t"))
    seen = cut(
        spans[0].unionByName(spans[1])
        .withColumns({"reach": F.max(known["end"]).over(so_far), "latest": F.last(known, ignorenulls=True).over(so_far)})
        .withColumn("following", F.last(known["start"], ignorenulls=True).over(from_end))
        .where("is_token = 1")
        .withColumn("seed", F.when(F.col("latest.start") == F.col("t.start"), F.col("latest")))
        # A token that a known span covers in part is neither a seed nor a candidate.
        .where("seed is not null or not (coalesce(reach > t.start, false) or coalesce(following < t.end, false))")
        # A seed's value is its whole span, which may hold blanks.
        .select("doc_id", "tag", "seed.kind", F.explode(F.split("t.context", "\n")).alias("context"), "t.start",
                F.coalesce("seed.value", F.regexp_replace("t.value", r"[.,;:!?)\]}\"']+$", "")).alias("value"))
        .where((F.col("context") != "") & (F.col("kind").isNotNull() | (F.length("value") >= 6)))
    )
    patterns = score_patterns(seen.select("context", "value", "kind"), rounds, least_seeds, least_score)
    learned = (
        seen.where("kind is null").drop("kind").join(patterns, "context")
        .groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "start", "value")
        .agg(F.max_by("kind", "score").alias("kind"))
        .groupBy("_id", "_tag")
        .agg(F.sort_array(F.collect_set(F.struct("kind", "start", (F.col("start") + F.length("value")).alias("end"), "value"))).alias("learned"))
    )
    bare = "array<struct<kind:string,start:int,end:int,value:string>>"
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag"))
    return rows.join(learned, same, "left").select(
        "doc_id",
        F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))).cast(bare).alias("known"),
        F.coalesce(F.col("learned").cast(bare), F.array().cast(bare)).alias("learned"),
    )


def of_kind(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, by kind in report order, then by start."""
    by_kind = [F.array_sort(of_kind(kind, spans), lambda a, b: a["start"] - b["start"])
               for kind in FORMATS]
    return F.array_join(F.transform(F.concat(*by_kind), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, and the places of all spans."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    counts = [F.size(of_kind(kind, F.col("known"))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
        span_list(F.concat("known", "learned")).alias("spans"), F.size("learned").alias("n_learned"),
    )
