"""Landed CSV event files: parsing, quarantine and file audits.

Two entry points share one set of rules:

* ``read_events_csv`` reads landed files with a header row into the nine
  typed columns.  Lines that do not fit (wrong field count, a time not in
  ``yyyy-MM-dd HH:mm:ss UTC``, an id that is not an integer, a price that is
  not a decimal number) are returned verbatim, with their file, so they can
  be quarantined instead of failing the load.
* ``parse_event_lines`` applies the same rules to a table of lines
  (file name, line number, text) with built-in column functions, naming the
  first rule each bad line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.ranking import earlier_total
from cartwheel.sources.tables import RAW_EVENT_COLUMNS

#: The header line every landed file starts with.
EVENT_CSV_HEADER = ("event_time,event_type,product_id,category_id,category_code,brand,price,"
                    "user_id,user_session")
#: Time format of landed files (always UTC).
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"

CORRUPT = "_corrupt_record"


def read_events_csv(spark: SparkSession, paths, infer: bool = False,
                    recursive: bool = False) -> DataFrame:
    """Read landed CSV files; returns good and bad rows together.

    Columns: the nine raw event columns, ``_corrupt_record`` (the verbatim
    line when the row is malformed, else NULL) and ``source_file`` (the
    physical file).  Use ``good_rows`` / ``bad_rows`` to split.  With
    ``infer`` the schema is inferred instead (one extra pass over the files).
    """
    if infer:
        reader = (spark.read.option("header", True).option("inferSchema", True).option("escape", '"')
                       .option("timestampFormat", EVENT_TIME_FORMAT).option("timeZone", "UTC"))
        df = reader.option("recursiveFileLookup", recursive).csv(paths)
        return df.withColumn("source_file", F.col("_metadata.file_path"))
    lines = read_text_lines(spark, paths, recursive).where(F.col("value") != EVENT_CSV_HEADER)
    # headers are gone, so every line counts as one of the file's body
    parsed = parse_event_lines(lines.select(F.col("_file").alias("file_name"), F.lit(2).alias("line_no"),
                                            F.col("value").alias("line")))
    return parsed.select(*RAW_EVENT_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("line")).alias(CORRUPT),
                         F.col("file_name").alias("source_file"))


def good_rows(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col(CORRUPT).isNull()).select(*RAW_EVENT_COLUMNS)


def bad_rows(loaded: DataFrame) -> DataFrame:
    """Malformed lines: the file, the verbatim line, and the typed columns, which are NULL."""
    return loaded.where(F.col(CORRUPT).isNotNull()).select(
        "source_file", F.col(CORRUPT).alias("line"), *RAW_EVENT_COLUMNS)


# ---------------------------------------------------------------------------
# Rules over a table of lines

_FIELD_NAMES = [f"f{i}" for i in range(9)]
_QUOTED = r'"([^"]|"")*"'


def field_count(line: Column) -> Column:
    """Number of CSV fields in a line, commas inside quotes not counted."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED, ""), ",", -1))


def _fields(line: Column) -> Column:
    # a quote inside a quoted field is doubled; a backslash is text
    return F.from_csv(line, ", ".join(f"{n} string" for n in _FIELD_NAMES), {"escape": '"'})


#: Texts that are numbers: Spark's casts also take padded text, NaN and type suffixes.
_WHOLE = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Classify landed lines and parse the good ones.

    Input columns: file_name, line_no, line.  Header lines (line 1) and empty
    lines are dropped.  Output: file_name, line_no, line, ``reason`` (NULL
    for a good line, else the first of 'field_count', 'bad_time',
    'bad_number') and the nine typed raw columns (NULL on bad lines).
    An empty field is NULL and never a reason; other text is kept verbatim.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = data.withColumns({"_n": field_count(F.col("line")), "_f": _fields(F.col("line"))})
    f = [F.col(f"_f.{n}") for n in _FIELD_NAMES]
    ts = F.try_to_timestamp(F.regexp_replace(f[0], " UTC$", "Z"), F.lit("yyyy-MM-dd HH:mm:ssX"))
    time_ok = f[0].isNull() | (f[0].rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$")
                               & ts.isNotNull())
    as_long = [F.when(f[i].rlike(_WHOLE), f[i].try_cast("bigint")) for i in (2, 3, 7)]
    price = F.when(f[6].rlike(_DECIMAL), f[6].try_cast("double"))
    numbers_ok = ((f[2].isNull() | as_long[0].isNotNull()) & (f[3].isNull() | as_long[1].isNotNull())
                  & (f[7].isNull() | as_long[2].isNotNull()) & (f[6].isNull() | price.isNotNull()))
    reason = (F.when(F.col("_n") != 9, "field_count")
               .when(~time_ok, "bad_time")
               .when(~numbers_ok, "bad_number"))
    good = reason.isNull()
    return parsed.select(
        "file_name", "line_no", "line", reason.alias("reason"),
        F.when(good, ts).alias("event_time"),
        F.when(good, f[1]).alias("event_type"),
        F.when(good, as_long[0]).alias("product_id"),
        F.when(good, as_long[1]).alias("category_id"),
        F.when(good, f[4]).alias("category_code"),
        F.when(good, f[5]).alias("brand"),
        F.when(good, price).alias("price"),
        F.when(good, as_long[2]).alias("user_id"),
        F.when(good, f[8]).alias("user_session"),
    )


def loaded_lines(lines: DataFrame) -> DataFrame:
    """The raw event rows of the well-formed lines, with file name and line number."""
    return (parse_event_lines(lines).where(F.col("reason").isNull())
            .select("file_name", "line_no", *RAW_EVENT_COLUMNS))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every data line that cannot be loaded, with the reason."""
    return (parse_event_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def _content_fingerprints(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ranked non-empty lines, per-file fingerprints).

    A fingerprint is the line count and two order-sensitive sums of hashes.
    A line's position is its rank among the file's non-empty lines: its
    number minus the empty lines before it, a running count taken per block
    of line numbers (``ranking.earlier_total``) so no file is ordered whole.
    """
    marks = lines.select("file_name", "line_no",
                         F.when(F.col("line") == "", 1).otherwise(0).alias("_empty"))
    before = earlier_total(marks, "file_name", "line_no", "_empty", "_empties_before",
                           bucket_us=1_000_000)
    body = lines.where(F.col("line") != "").join(before, ["file_name", "line_no"])
    ranked = body.select("file_name", "line",
                         (F.col("line_no") - F.col("_empties_before")).alias("_pos"))
    return ranked, ranked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.pmod(F.xxhash64("_pos", "line"), F.lit(2147483647))).alias("_h1"),
        F.sum(F.pmod(F.hash("line", "_pos"), F.lit(2147483629))).alias("_h2"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """file_name -> duplicate_of: the smallest other file with the same non-empty lines.

    Files are grouped by content fingerprint; in each group the smallest name
    is the representative and every file is verified line by line against it,
    so equal fingerprints alone never decide.  No pairs of files are formed:
    each file's answer is the group's smallest name (or, for the smallest
    itself, the second smallest).
    """
    ranked, prints = _content_fingerprints(lines)
    group = ["_lines", "_h1", "_h2"]
    first = prints.groupBy(*group).agg(F.min("file_name").alias("_first"))
    members = prints.join(first, group).select("file_name", "_first", *group)
    # Verify each member against its representative, position by position.
    mine = ranked.select("file_name", "_pos", F.col("line").alias("_mine"))
    theirs = ranked.select(F.col("file_name").alias("_first"), "_pos",
                           F.col("line").alias("_theirs"))
    differs = (members.where(F.col("file_name") != F.col("_first"))
                      .select("file_name", "_first")
                      .join(mine, "file_name")
                      .join(theirs, ["_first", "_pos"], "left")
                      .where(~F.col("_mine").eqNullSafe(F.col("_theirs")))
                      .select("file_name").distinct())
    verified = members.join(differs, "file_name", "left_anti")
    second = (verified.where(F.col("file_name") != F.col("_first"))
                      .groupBy(*group).agg(F.min("file_name").alias("_second")))
    verified = verified.join(second, group, "left")
    dup = F.when(F.col("file_name") != F.col("_first"), F.col("_first")).otherwise(F.col("_second"))
    return verified.select("file_name", dup.alias("duplicate_of")).where(
        F.col("duplicate_of").isNotNull())


def file_load_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: data lines, loaded and rejected rows, time range, duplicate."""
    parsed = parse_event_lines(lines)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("long").alias("loaded_rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).cast("long").alias("rejected_rows"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"))
    files = lines.select("file_name").distinct()
    out = (files.join(per_file, "file_name", "left")
                .join(duplicate_files(lines), "file_name", "left"))
    return out.select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("data_lines", "loaded_rows", "rejected_rows")],
        "min_event_time", "max_event_time", "duplicate_of")


# ---------------------------------------------------------------------------
# Landed files as numbered lines

def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Give every line of a text read its 1-based number within its file.

    ``raw_lines`` has ``value``, ``_file`` (the file path), ``_block`` (the
    byte offset where the read split starts) and ``_row`` (a monotonically
    increasing id taken right at the scan).  Within a split the lines keep
    their order; splits of one file are ordered by their offsets; so a
    line's number is the count of lines in earlier splits of its file plus
    its place in its own split.  Only one row per split is aggregated and
    ordered, never a whole file.  The input must be read once (persisted or
    checkpointed) so both uses see the same ids.
    """
    splits = raw_lines.groupBy("_file", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (raw_lines.join(offsets, ["_file", "_block"])
                     .select(F.col("_file").alias("file_name"),
                             (F.col("_before") + F.col("_row") - F.col("_first") + 1)
                             .cast("long").alias("line_no"),
                             F.col("value").alias("line")))


def read_text_lines(spark: SparkSession, paths, recursive: bool = True) -> DataFrame:
    """Landed files as raw text lines tagged for ``number_lines`` (not yet numbered)."""
    reader = spark.read.option("recursiveFileLookup", recursive)
    text = reader.text(paths) if isinstance(paths, str) else reader.text(*paths)
    return text.select("value", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_row"))
