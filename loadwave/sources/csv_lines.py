"""Parse raw CSV export lines (one table row per text line) into typed readings.

Rules, applied per line:

* one trailing carriage return is removed from every line, and a byte-order
  mark from the start of line 1;
* line 1 is the header and must read ``Local_time,Unit,RunNumber,MWSEL`` or
  ``Local_Time,Unit,RunNumber,MWSEL``; otherwise every line of the file is
  rejected as ``bad_header``;
* empty lines and repeated header lines are skipped;
* any other line is a data line. It is accepted when it splits on commas
  into exactly four fields (enclosing double quotes removed, spaces kept),
  the first is a valid ``yyyy-MM-dd HH:mm:ss`` time, the third an integer and
  the fourth a decimal number or one of the missing-value tokens (empty,
  ``NaN``, ``nan``, ``NULL``, ``n/a``), which give NULL. Otherwise the line is
  rejected with the first failing check: ``field_count``, ``bad_time``,
  ``bad_run``, ``bad_value``.

The header check needs line 1 of each file on every line of that file. That
is a join of the lines with one row per file; the per-file table is broadcast
when its counted size is within the limit, otherwise joined by a shuffle in
which adaptive execution splits oversized files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwave.sources.tables import join_small

# Patterns end in \z (end of input): in Java regular expressions $ also matches
# before a trailing line terminator, which would let a stray carriage return through.
# The two accepted spellings of the header line.
HEADERS = ("Local_time,Unit,RunNumber,MWSEL", "Local_Time,Unit,RunNumber,MWSEL")
# Tokens of the value field that stand for a missing reading.
MISSING_TOKENS = ("", "NaN", "nan", "NULL", "n/a")
BOM = "\ufeff"

_TIME_RE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_INT_RE = r"^[+-]?\d+\z"
_DEC_RE = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

REJECT_REASONS = ("bad_header", "field_count", "bad_time", "bad_run", "bad_value")


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"\z', "$1")


def _parse_time(field: Column) -> Column:
    """A zone-less timestamp from ``yyyy-MM-dd HH:mm:ss``, NULL if not a valid time.

    The pattern is checked once; its parts then sit at fixed positions.
    """

    def part(pos: int, size: int) -> Column:
        return F.substring(field, pos, size).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(8,6)")
    )
    # Second 60 and year 0 would otherwise pass as other times.
    return F.when(field.rlike(_TIME_RE) & (part(18, 2) < 60) & (part(1, 4) > 0), ts)


def classify_lines(lines: DataFrame, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Every line with ``kind`` (data / skip / reject), ``reason`` and the parsed fields.

    Each step is its own projection, so every field is split, unquoted and
    parsed once per line.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BOM}", "")).otherwise(text)
    staged = lines.select("file_name", "line_no", "line", text.alias("_text"))

    headers = staged.where(F.col("line_no") == 1).select(
        "file_name", F.col("_text").isin(*HEADERS).alias("_header_ok")
    )
    staged = join_small(staged, headers, ["file_name"], "left", broadcast_limit)

    fields = F.transform(F.split(F.col("_text"), ",", -1), _unquote)
    staged = staged.select("*", fields.alias("_fields"))
    staged = staged.select(
        "*",
        F.size("_fields").alias("_n"),
        *[F.get("_fields", i).alias(f"_f{i}") for i in range(4)],
    )
    run = F.when(F.col("_f2").rlike(_INT_RE), F.col("_f2").try_cast("bigint"))
    is_missing = F.col("_f3").isin(*MISSING_TOKENS)
    value = F.when(~is_missing & F.col("_f3").rlike(_DEC_RE), F.col("_f3").try_cast("double"))
    header_ok = F.coalesce(F.col("_header_ok"), F.lit(False))
    skip = (F.col("_text") == "") | F.col("_text").isin(*HEADERS)
    staged = staged.select(
        "file_name",
        "line_no",
        "line",
        "_n",
        "_f1",
        header_ok.alias("_ok"),
        skip.alias("_skip"),
        _parse_time(F.col("_f0")).alias("_t"),
        run.alias("_r"),
        is_missing.alias("_missing"),
        value.alias("_v"),
    )
    reason = (
        F.when(~F.col("_ok"), "bad_header")
        .when(F.col("_skip"), None)
        .when(F.col("_n") != 4, "field_count")
        .when(F.col("_t").isNull(), "bad_time")
        .when(F.col("_r").isNull(), "bad_run")
        .when(~F.col("_missing") & F.col("_v").isNull(), "bad_value")
    )
    staged = staged.withColumn("reason", reason)
    kind = (
        F.when(~F.col("_ok"), "reject")
        .when(F.col("_skip"), "skip")
        .when(F.col("reason").isNotNull(), "reject")
        .otherwise("data")
    )
    staged = staged.withColumn("kind", kind)
    is_data = F.col("kind") == "data"
    return staged.select(
        "file_name",
        "line_no",
        "line",
        "kind",
        "reason",
        F.when(is_data, F.col("_t")).alias("Local_time"),
        F.when(is_data, F.col("_f1")).alias("Unit"),
        F.when(is_data, F.col("_r")).alias("RunNumber"),
        F.when(is_data, F.col("_v")).alias("MWSEL"),
    )


def accepted_readings(classified: DataFrame) -> DataFrame:
    """Typed readings of the accepted data lines, with their file and line number."""
    return classified.where(F.col("kind") == "data").select(
        "file_name", "line_no", "Local_time", "Unit", "RunNumber", "MWSEL"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines set aside, with the original text and the first failing check."""
    return classified.where(F.col("kind") == "reject").select("file_name", "line_no", "line", "reason")


# Reference SQL for the parsing rules over a ``reading_lines`` view; ``LINES_CTE_SQL``
# ends in ``parsed`` with one row per line: kind, reason and the typed fields.
LINES_CTE_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, line,
    CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t0
  FROM reading_lines
), l2 AS (
  SELECT *, CASE WHEN line_no = 1 AND prefix(t0, chr(65279)) THEN substring(t0, 2) ELSE t0 END AS t
  FROM l
), h AS (
  SELECT file_name, t IN ('Local_time,Unit,RunNumber,MWSEL', 'Local_Time,Unit,RunNumber,MWSEL') AS ok
  FROM l2 WHERE line_no = 1
), f AS (
  SELECT l2.*, coalesce(h.ok, false) AS ok,
    [CASE WHEN length(x) >= 2 AND prefix(x, '"') AND suffix(x, '"') THEN substring(x, 2, length(x) - 2) ELSE x END
     FOR x IN string_split(t, ',')] AS u
  FROM l2 LEFT JOIN h USING (file_name)
), p AS (
  SELECT *, len(u) AS n,
    CASE WHEN regexp_full_match(u[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(u[1], '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(u[3], '[+-]?\d+') THEN TRY_CAST(u[3] AS BIGINT) END AS run,
    u[4] IN ('', 'NaN', 'nan', 'NULL', 'n/a') AS missing,
    CASE WHEN regexp_full_match(u[4], '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(u[4] AS DOUBLE) END AS val
  FROM f
), parsed AS (
  SELECT file_name, line_no, line,
    CASE WHEN NOT ok THEN 'bad_header'
         WHEN t = '' OR t IN ('Local_time,Unit,RunNumber,MWSEL', 'Local_Time,Unit,RunNumber,MWSEL') THEN NULL
         WHEN n != 4 THEN 'field_count'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN run IS NULL THEN 'bad_run'
         WHEN NOT missing AND val IS NULL THEN 'bad_value' END AS reason,
    CASE WHEN NOT ok THEN 'reject'
         WHEN t = '' OR t IN ('Local_time,Unit,RunNumber,MWSEL', 'Local_Time,Unit,RunNumber,MWSEL') THEN 'skip'
         WHEN n != 4 OR ts IS NULL OR run IS NULL OR (NOT missing AND val IS NULL) THEN 'reject'
         ELSE 'data' END AS kind,
    CAST(ts AS TIMESTAMP) AS Local_time, u[2] AS Unit, run AS RunNumber, CASE WHEN missing THEN NULL ELSE val END AS MWSEL
  FROM p
)
"""

ACCEPTED_READINGS_SQL = LINES_CTE_SQL + """
SELECT file_name, line_no, Local_time, Unit, RunNumber, MWSEL FROM parsed WHERE kind = 'data'
"""

REJECTED_LINES_SQL = LINES_CTE_SQL + """
SELECT file_name, line_no, line, reason FROM parsed WHERE kind = 'reject'
"""
