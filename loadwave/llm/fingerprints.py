"""Document fingerprints: bottom-k sketches of word shingles, as plain column expressions.

A sketch holds the ``k`` smallest hashes of a text's distinct shingles. Sketches
of parts merge into the sketch of the whole, and two sketches estimate how much
their texts share, without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwave.llm.common import let, words

#: Bits of a shingle hash; 48 keep sketches small and different shingles of a text apart.
BITS = 48
NONE = "array<bigint>"


def shingle_hashes(text: Column, length: int = 5) -> Column:
    """Hashes of all runs of ``length`` words; a shorter text is one shingle, a blank or NULL one has none."""

    def runs(w: Column) -> Column:
        n = F.size(w)
        return (
            F.when(n == 0, F.array().cast(NONE))
            .when(n < length, F.array(F.xxhash64(F.concat_ws(" ", w))))
            .otherwise(
                F.transform(F.sequence(F.lit(0), n - length), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(length)]))
            )
        )

    hashes = let(words(F.coalesce(text, F.lit(""))), runs)
    return F.transform(hashes, lambda h: F.shiftrightunsigned(h, 64 - BITS))


def sketch(text: Column, k: int = 128, length: int = 5) -> Column:
    """The ``k`` smallest distinct shingle hashes in ascending order; equal texts have equal sketches."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, length))), 1, k)


def merge(a: Column, b: Column, k: int = 128) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of shingles in both texts among those in either (0 to 1); two empty texts are alike."""
    both = let(merge(a, b, k), lambda m: F.struct(F.size(m).alias("n"), F.size(F.array_intersect(
        m, F.array_intersect(a, b))).alias("shared")))
    return let(both, lambda s: F.when(s["n"] == 0, F.lit(1.0)).otherwise(s["shared"] / F.greatest(s["n"], F.lit(1))))


def distinct_shingles(a: Column, k: int = 128) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    spread = F.element_at(a, -1).cast("double") / float(1 << BITS)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / spread)


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of the first text's shingles that the second has (0 to 1); 1 for an empty first text."""
    like = resemblance(a, b, k)
    shared = like / (1 + like) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / F.greatest(
        distinct_shingles(a, k), F.lit(1.0))))


def as_text(a: Column) -> Column:
    """A sketch as a compact string; empty for a text without words."""
    digits = F.transform(a, lambda h: F.lpad(F.hex(h), BITS // 4, "0"))
    return F.translate(F.base64(F.unhex(F.array_join(digits, ""))), "\r\n", "")


def fingerprint_versions(docs: DataFrame, columns: dict[str, str], k: int = 128, length: int = 5) -> DataFrame:
    """``docs`` with a sketch for each text column: ``columns`` maps text columns to the names of their sketches.

    Every row is kept, repeated ones too; NULL and blank texts have an empty
    sketch. Columns with the names of sketches are replaced.
    """
    return docs.withColumns({name: sketch(F.col(text), k, length) for text, name in columns.items()})
