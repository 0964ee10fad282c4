"""Landed CSV files, stored one row per text line (``landing_lines``).

A rerun writes the same object key again as a new version; per key the
version with the latest ``landed_at`` (ties: larger ``version_id``) is current.
A good file has three header lines (field names after ``Price``, the vendor
symbol after ``Ticker``, ``Date`` and empty cells) and then one bar per line.

Scale notes: current versions are chosen on a per-version summary (partial
aggregation collapses each version to one row before any shuffle), and lines
are filtered with a semi-join on ``version_id``, which AQE turns into a
broadcast when the summary is small.  A key that is re-landed very often
therefore never lands in one task.  After the filter each series is one file,
so every later window is partitioned by ``(snapshot_date, ticker)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.keys import trusted_key
from barflow.session import by_series
from barflow.functions.parsing import DECIMAL_PATTERN, parse_decimal, parse_iso_date, parse_whole, strip_cr

SERIES = ("snapshot_date", "ticker")
# Header field names the cleaner needs, as the vendor writes them.
REQUIRED_FIELDS = ("Close", "High", "Low", "Open", "Volume")
FIELD_COLUMNS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}
FIRST_DATA_LINE = 3
# Annotated columns that bars and the status of files need.
CLEANED = (*SERIES, "object_key", "version_id", "is_data", "first_copy", "valid", "reason",
           "date", "open", "high", "low", "close", "volume")
# A line whose cells after the first are each empty or a decimal number.
CELLS_AFTER_FIRST_PATTERN = "^[^,]*(,(" + DECIMAL_PATTERN.strip("^$") + ")?)*$"


def version_summary(lines: DataFrame, with_lines: bool = False) -> DataFrame:
    """One row per (object_key, version_id): landed_at, ticker, snapshot_date and, on request, its line count.

    Counting distinct line numbers needs a second aggregation stage, so it is
    only done for the catalog.
    """
    aggs = [F.max("landed_at").alias("landed_at"), F.first("ticker").alias("ticker"),
            F.first("snapshot_date").alias("snapshot_date")]
    if with_lines:
        aggs.append(F.count_distinct("line_no").alias("lines"))
    return lines.groupBy("object_key", "version_id").agg(*aggs)


def _latest(cols: list[str]) -> Column:
    return F.max(F.struct("landed_at", "version_id", *cols)).alias("__cur")


def current_versions(lines: DataFrame) -> DataFrame:
    """The current version of each object key: object_key, version_id, landed_at, ticker, snapshot_date."""
    cur = version_summary(lines).groupBy("object_key").agg(_latest(["ticker", "snapshot_date"]))
    return cur.select("object_key", *[F.col(f"__cur.{c}").alias(c)
                                      for c in ("version_id", "landed_at", "ticker", "snapshot_date")])


def landing_catalog(lines: DataFrame) -> DataFrame:
    """Per object key: version count, current version and its landing time and size, first landing."""
    per_key = version_summary(lines, with_lines=True).groupBy("object_key").agg(
        F.count("version_id").alias("versions"),
        _latest(["lines", "ticker", "snapshot_date"]),
        F.min("landed_at").alias("first_landed_at"),
    )
    return per_key.select(
        "object_key", F.col("__cur.ticker").alias("ticker"), F.col("__cur.snapshot_date").alias("snapshot_date"),
        "versions", F.col("__cur.version_id").alias("current_version_id"),
        F.col("__cur.landed_at").alias("current_landed_at"), "first_landed_at",
        F.col("__cur.lines").alias("lines"))


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of current versions only."""
    return lines.join(current_versions(lines).select("version_id"), "version_id", "left_semi")


def header_fields(lines: DataFrame) -> DataFrame:
    """Field level of each current header that starts with ``Price,``: (version_id, object_key, position, field)."""
    head = current_lines(lines).where(F.col("line_no") == 0).select(
        "version_id", "object_key", strip_cr("line").alias("text")).where(F.col("text").startswith("Price,"))
    return (head.select("version_id", "object_key", F.posexplode(F.split("text", ",", -1)).alias("position", "field"))
            .where(F.col("position") >= 1)
            .select("version_id", "object_key", F.col("position").cast("int").alias("position"), "field"))


def parse_dates(lines: DataFrame) -> DataFrame:
    """Every data line of every version: text before the first comma and its strict date (or NULL)."""
    text = strip_cr("line")
    date_text = F.substring_index(text, ",", 1)
    return (lines.where(F.col("line_no") >= FIRST_DATA_LINE)
            .select("version_id", "line_no", date_text.alias("date_text"))
            .withColumn("date", parse_iso_date("date_text")))


def annotate_lines(lines: DataFrame, current_only: bool = True) -> DataFrame:
    """Current lines with their file header, parsed cells and validity flags.

    With ``current_only=False`` every version present in ``lines`` is treated
    as its own file (used when specific versions are cleaned on demand).

    Adds: ``text`` (no trailing CR), ``header`` (line 0), ``is_data`` (line 3
    on), ``first_copy`` (first of identical lines), ``ends_cr`` (``line`` had a
    trailing CR), ``date``, the five bar values, ``line_ok``, ``date_twice`` (a different line has
    the date too) and the per-file ``header_ok``, ``valid`` and ``reason``.

    Lines are sorted once, by file, date text and text; all window passes go over that order. Within
    a date text they find the first copy of identical lines and different lines that share a date. A
    header is taken apart on its own line only, and the field positions found there go to all lines of the file.
    """
    series = list(SERIES if current_only else (*SERIES, "version_id"))
    source = by_series(current_lines(lines) if current_only else lines, series)
    cur = source.select(*SERIES, "object_key", "version_id", "line_no", strip_cr("line").alias("text"),
                        F.col("line").endswith("\r").alias("ends_cr"))
    # Headers are apart, so a header line that comes again among the bars isn't taken for a copy.
    date_order = [*series, "is_data", "date_text"]
    cur = cur.withColumns({
        "is_data": F.col("line_no") >= FIRST_DATA_LINE,
        "date_text": F.substring_index("text", ",", 1),
    }).sortWithinPartitions(*date_order, "text", "line_no")
    w_file = Window.partitionBy(*series)
    w_date = Window.partitionBy(*date_order).orderBy("text", "line_no")
    w_date_all = w_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    data_text = F.when(F.col("is_data"), F.col("text"))

    hdr = F.split("text", ",", -1)
    positions = {field: F.array_position(hdr, field).cast("int") for field in REQUIRED_FIELDS}
    header_ok = hdr[0] == "Price"
    for field in REQUIRED_FIELDS:
        header_ok = header_ok & (positions[field] > 1)
    head = F.struct("text", header_ok.alias("ok"), F.size(hdr).alias("cells"),
                    *[positions[field].alias(col) for field, col in FIELD_COLUMNS.items()])
    cur = cur.withColumns({
        "first_copy": F.coalesce(F.lag("text").over(w_date) != F.col("text"), F.lit(True)),
        "date_twice": F.coalesce(F.min(data_text).over(w_date_all) != F.max(data_text).over(w_date_all), F.lit(False)),
        "__head": F.max(F.when((F.col("line_no") == 0) & F.col("text").isNotNull(), head)).over(w_file),
    })

    cur = cur.withColumns({
        "header": F.col("__head.text"),
        "header_ok": F.coalesce("__head.ok", F.lit(False)),
        "__cells": F.split("text", ",", -1),
        "__numbers_ok": F.col("text").rlike(CELLS_AFTER_FIRST_PATTERN),
    })
    cur = cur.withColumns({
        "__n_cells": F.size("__cells") == F.col("__head.cells"),
        **{f"__cell_{c}": F.when(F.col(f"__head.{c}") > 0, F.try_element_at("__cells", F.col(f"__head.{c}")))
           for c in FIELD_COLUMNS.values()},
    })
    # Cells after the first are numbers or empty if the whole line's are.
    number = lambda c, position: F.when(F.col("__numbers_ok") & (position > 1), c.try_cast("double")).otherwise(parse_decimal(c))
    cur = cur.withColumns({
        "date": parse_iso_date("date_text"),
        **{c: number(F.col(f"__cell_{c}"), F.col(f"__head.{c}")) for c in ("open", "high", "low", "close")},
        "volume": parse_whole("__cell_volume"),
    })
    vol_cell = F.col("__cell_volume")
    line_ok = (F.col("date").isNotNull() & F.col("__n_cells") & F.col("__numbers_ok")
               & (vol_cell.isNull() | (vol_cell == "") | F.col("volume").isNotNull()))
    counted = F.col("is_data") & F.col("first_copy")
    cur = cur.withColumn("line_ok", line_ok)
    bad_line = F.max(F.when(counted & ~F.col("line_ok"), F.lit(1)).otherwise(F.lit(0))).over(w_file) > 0
    dup_date = F.max(F.when(counted & F.col("date_twice"), F.lit(1)).otherwise(F.lit(0))).over(w_file) > 0
    cur = cur.withColumns({"__bad_line": bad_line, "__dup_any": dup_date})
    reason = (F.when(~F.col("header_ok"), F.lit("header is not 'Price' with Close, High, Low, Open and Volume"))
              .when(F.col("__bad_line"), F.lit("a bar line has a bad date, cell count or number"))
              .when(F.col("__dup_any"), F.lit("a date appears on two different lines")))
    return cur.withColumns({"reason": reason, "valid": reason.isNull()}).drop(
        "__head", "__cells", "__n_cells", "__numbers_ok", "__bad_line", "__dup_any",
        *[f"__cell_{c}" for c in FIELD_COLUMNS.values()])


def landed_bars(annotated: DataFrame) -> DataFrame:
    """Bars of files whose header starts with ``Price``: one row per distinct line with a valid date."""
    return (annotated.where(F.col("header").startswith("Price") & F.col("is_data") & F.col("first_copy")
                            & F.col("date").isNotNull())
            .select(*SERIES, "date", "open", "high", "low", "close", "volume"))


def valid_bars(annotated: DataFrame) -> DataFrame:
    """Bars of valid current files, one series per (snapshot_date, ticker), dates unique."""
    return (annotated.where(F.col("valid") & F.col("is_data") & F.col("first_copy"))
            .select(*SERIES, "object_key", "version_id", "date", "open", "high", "low", "close", "volume"))


def file_status(annotated: DataFrame) -> DataFrame:
    """Per current file: version, 200 or 500 with a reason, distinct bar lines, trusted key."""
    return annotated.groupBy(*SERIES, "object_key", "version_id").agg(
        F.max(F.when(F.col("valid"), F.lit(200)).otherwise(F.lit(500))).alias("status_code"),
        F.max("reason").alias("reason"),
        F.count_if(F.col("is_data") & F.col("first_copy")).alias("bar_lines"),
    ).withColumn("trusted_key", trusted_key("object_key"))


def offending_lines(annotated: DataFrame) -> DataFrame:
    """The lines that make files invalid, as landed, each with a reason.

    Of a file without a valid header only line 0 counts, with a NULL line if the file has none. Otherwise
    every bar line counts that can't be read or shares its date with a different line, repeats included.
    """
    bad = annotated.where(~F.col("header_ok") | (F.col("is_data") & (~F.col("line_ok") | F.col("date_twice"))))
    cells, fields = (F.size(F.split(c, ",", -1)) for c in ("text", "header"))
    reason = (F.when(~F.col("header_ok"), F.col("reason"))
              .when(F.col("date").isNull(), F.lit("no real yyyy-MM-dd date"))
              .when(cells != fields, F.lit("another number of cells than fields"))
              .when(~F.col("line_ok"), F.lit("a cell is no valid number"))
              .otherwise(F.lit("a different line has the same date")))
    line = F.concat("text", F.when(F.col("ends_cr"), F.lit("\r")).otherwise(F.lit("")))
    number = F.when(F.col("header_ok"), F.col("line_no")).otherwise(F.lit(0))
    return bad.groupBy(*SERIES, "object_key", "version_id", number.alias("line_no")).agg(
        F.max(F.when(F.col("header_ok") | (F.col("line_no") == 0), line)).alias("line"), F.max(reason).alias("reason"))
