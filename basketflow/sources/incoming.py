"""Parsing of delivered CSV files that arrive as (file_name, line_no, line) rows.

All parsing is done with JVM regular expressions on each line, so files of
any size are parsed in parallel, line by line, with no Python in the loop.
The grammar is the usual CSV one: cells are separated by commas outside
quotes; a quoted cell may hold commas and doubled quotes; an empty unquoted
cell is NULL and a quoted empty cell is an empty string. The patterns use
possessive quantifiers so that long JSON cells never cause deep backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.schemas import RAW_COLUMNS

# A quoted cell: opening quote, text with doubled quotes, closing quote.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# An unquoted cell: anything but a comma, not starting with a quote; or empty.
_PLAIN = r'[^,"][^,]*+'
_CELL = rf"(?:{_QUOTED}|{_PLAIN}|)"

# A line made of complete cells.
WELL_FORMED = rf"^{_CELL}(?:,{_CELL})*+$"
# A line whose last cell opens a quote that is never closed.
UNCLOSED = rf"^(?:{_CELL},)*+\"[^\"]*+(?:\"\"[^\"]*+)*+$"
# One cell with its leading separator (the line is prefixed with a comma).
_CELL_WITH_SEP = rf",({_QUOTED}|{_PLAIN}|)"

_HEADER_SORTED = sorted(RAW_COLUMNS)


def split_cells(line: Column) -> Column:
    """Raw cell texts of a well-formed line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_WITH_SEP), 1)


def cell_value(cell: Column) -> Column:
    """Unquote a raw cell: quoted -> inner text with doubled quotes undone; empty -> NULL."""
    return (
        F.when(cell == "", F.lit(None).cast("string"))
        .when(cell.startswith('"'), F.regexp_replace(F.substring(cell, F.lit(2), F.length(cell) - 2), '""', '"'))
        .otherwise(cell)
    )


def header_names(cells: Column) -> Column:
    """Header cells normalised for comparison: unquoted, trimmed, lower case."""
    return F.transform(cells, lambda c: F.lower(F.trim(cell_value(c))))


def is_header(cells: Column) -> Column:
    """True when the cells are exactly the nine raw column names, in any order."""
    return F.array_sort(header_names(cells)) == F.array(*[F.lit(c) for c in _HEADER_SORTED])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and split every line of every delivered file, each file once.

    Output columns: file_name, line_no, line, header_ok (of the file),
    status ('header', 'record', 'blank', 'repeated_header', 'bad_header',
    'unclosed_quote', 'wrong_cell_count') and the nine raw columns bound by
    the file's header (meaningful where status is 'record').
    """
    once = lines.dropDuplicates(["file_name", "line_no"])
    shaped = once.select(
        "file_name",
        "line_no",
        "line",
        F.col("line").rlike(WELL_FORMED).alias("_wf"),
        F.col("line").rlike(UNCLOSED).alias("_open"),
    ).withColumn("_cells", F.when(F.col("_wf"), split_cells(F.col("line"))))
    shaped = shaped.withColumn("_vals", F.transform("_cells", cell_value))
    headers = shaped.where(F.col("line_no") == 1).select(
        "file_name",
        F.coalesce(F.col("_wf") & (F.size("_cells") == len(RAW_COLUMNS)) & is_header(F.col("_cells")), F.lit(False)).alias(
            "header_ok"
        ),
        F.when(F.col("_wf"), header_names(F.col("_cells"))).alias("_names"),
    )
    j = shaped.join(headers, "file_name", "left").withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
    nine = F.col("_wf") & (F.size("_cells") == len(RAW_COLUMNS))
    status = (
        F.when(~F.col("header_ok"), F.lit("bad_header"))
        .when(F.col("line_no") == 1, F.lit("header"))
        .when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(nine & is_header(F.col("_cells")), F.lit("repeated_header"))
        .when(F.col("_open"), F.lit("unclosed_quote"))
        .when(~nine, F.lit("wrong_cell_count"))
        .otherwise(F.lit("record"))
    )
    # Cells bound to columns by the file's header; meaningful for records only
    # (other lines are told apart by ``status``).
    bound = [F.get("_vals", F.array_position("_names", F.lit(c)).cast("int") - 1).alias(c) for c in RAW_COLUMNS]
    return j.select("file_name", "line_no", "line", "header_ok", status.alias("status"), *bound)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be read, with the reason."""
    return parsed.where(F.col("status").isin("bad_header", "unclosed_quote", "wrong_cell_count")).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def records(parsed: DataFrame) -> DataFrame:
    """Accepted records: file_name, line_no and the nine raw columns."""
    return parsed.where(F.col("status") == "record").select("file_name", "line_no", *RAW_COLUMNS)


def file_report(lines: DataFrame, parsed: DataFrame, kept: DataFrame) -> DataFrame:
    """Per delivered file: copies, lines, header status and line outcomes."""
    copies = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.count(F.lit(1)).alias("copies"))
    outcome = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_and("header_ok").alias("header_ok"),
        F.count_if(F.col("status") == "record").alias("parsed"),
        F.count_if(F.col("status").isin("bad_header", "unclosed_quote", "wrong_cell_count")).alias("rejected"),
        F.count_if(F.col("status").isin("blank", "repeated_header")).alias("skipped"),
    )
    kept_n = kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"))
    return (
        outcome.join(copies, "file_name", "left")
        .join(kept_n, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
            "lines",
            "header_ok",
            "parsed",
            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
            "rejected",
            "skipped",
        )
    )
