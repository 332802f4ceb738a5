"""Annual production, of the world or of every region, read from three layouts of irregular export files.

Input is one row per text line, ``(file_name, ln, line)``.  Lines are split
into cells with a quote-aware pattern, exploded with their positions and
joined back to per-file header positions, so every file is parsed in
parallel and no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.parsing import PLAIN_NUMERAL

# A comma outside double quotes: followed by an even number of quotes.
CELL_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
NUMERIC_LOOKING = r"^-?[0-9][0-9.,]*$"
YEAR_CELL = r"^[0-9]{4}$"

WIDE_PREFIX = "exports/production/wide_"
PAIRS_PREFIX = "exports/production/pairs_"
SERIES_PREFIX = "exports/production/series_"


def split_cells(line: Column, unquote: bool = True) -> Column:
    """Cells of a CSV line split at commas outside quotes, trimmed, quotes optionally removed."""
    cells = F.split(line, CELL_SEPARATOR)
    if unquote:
        return F.transform(cells, lambda c: F.trim(F.regexp_replace(c, '"', "")))
    return F.transform(cells, lambda c: F.trim(c))


def _number(cell: Column, strip_commas: bool = True) -> Column:
    v = F.regexp_replace(cell, ",", "") if strip_commas else cell
    return F.when(v.rlike(PLAIN_NUMERAL), v.try_cast("double"))


def _wide_values(lines: DataFrame, prefix: str) -> DataFrame:
    """``file_name``, ``label``, ``year`` and ``v`` of every value in exports with years across the columns.

    Data lines may have more leading cells than the header, so a value's year is counted from the label:
    the cell behind it belongs to the header's first year.
    """
    rows = lines.filter(F.col("file_name").startswith(prefix)).select(
        "file_name", "ln", split_cells(F.col("line")).alias("cells")
    )
    n_years = F.size(F.filter("cells", lambda c: c.rlike(YEAR_CELL)))
    header = rows.groupBy("file_name").agg(
        F.max(F.struct(n_years.alias("n"), (-F.col("ln")).alias("neg_ln"), F.col("cells"))).alias("h")
    ).select("file_name", (-F.col("h.neg_ln")).alias("header_ln"), F.col("h.cells").alias("hcells"))
    from_first = lambda cells, before: F.slice(cells, before + 1, F.greatest(F.size(cells) - before, F.lit(0)))
    leading = F.array_position(F.transform("hcells", lambda c: c.rlike(YEAR_CELL)), True).cast("int") - 1
    years = header.filter(leading >= 0).select("file_name", "header_ln", F.posexplode(from_first(F.col("hcells"), leading)).alias("pos", "cell")).filter(
        F.col("cell").rlike(YEAR_CELL)
    ).select("file_name", "header_ln", "pos", F.col("cell").cast("int").alias("year"))
    row_label = F.try_element_at(F.filter("cells", lambda c: (c != "") & ~c.rlike(NUMERIC_LOOKING)), F.lit(1))
    cells = rows.filter(row_label.isNotNull()).select(
        "file_name", "ln", row_label.alias("label"), F.posexplode(from_first(F.col("cells"), F.array_position("cells", row_label).cast("int"))).alias("pos", "cell")
    )
    values = cells.join(years, ["file_name", "pos"]).filter(F.col("ln") > F.col("header_ln"))
    return values.select("file_name", "label", "year", _number(F.col("cell")).alias("v")).filter(F.col("v").isNotNull())


def wide_years_to_long(lines: DataFrame, prefix: str = WIDE_PREFIX, label: str = "world") -> DataFrame:
    """World production per year from exports with years across the columns."""
    world = _wide_values(lines, prefix).filter(F.lower("label").contains(label.lower()))
    return world.groupBy("file_name", "year").agg(F.max("v").alias("production"))


def pairs_to_long(lines: DataFrame, prefix: str = PAIRS_PREFIX, label: str = "world", first_line: int = 6) -> DataFrame:
    """World production per year from exports whose world line alternates year and value."""
    last_world = (
        lines.filter(F.col("file_name").startswith(prefix) & F.lower("line").contains(label.lower()))
        .groupBy("file_name")
        .agg(F.max_by("line", "ln").alias("line"), F.max("ln").alias("ln"))
        .filter(F.col("ln") >= first_line)
    )
    cells = last_world.select("file_name", F.posexplode(split_cells(F.col("line"), unquote=False)).alias("pos", "cell"))
    tokens = cells.filter(F.col("pos") >= 1).select(
        "file_name", F.floor((F.col("pos") - 1) / 2).alias("pair"), ((F.col("pos") - 1) % 2).alias("kind"), "cell"
    )
    pairs = tokens.groupBy("file_name", "pair").agg(
        F.max(F.when(F.col("kind") == 0, F.col("cell"))).alias("y"),
        F.max(F.when(F.col("kind") == 1, F.col("cell"))).alias("v"),
    )
    parsed = pairs.select(
        "file_name",
        F.when(F.col("y").rlike(r"^[0-9]+$"), F.col("y").try_cast("int")).alias("year"),
        _number(F.col("v")).alias("v"),
    ).filter(F.col("year").isNotNull() & F.col("v").isNotNull())
    return parsed.groupBy("file_name", "year").agg(F.max("v").alias("production"))


def named_series_extract(
    lines: DataFrame, name: str = "Crude output, world", prefix: str = SERIES_PREFIX, header_lines: int = 10
) -> DataFrame:
    """One named series per year from exports with ``Series Name`` and ``Frequency`` header rows."""
    rows = lines.filter(F.col("file_name").startswith(prefix)).select(
        "file_name", "ln", split_cells(F.col("line")).alias("cells")
    )
    first = F.try_element_at("cells", F.lit(1))
    top = rows.filter(F.col("ln") <= header_lines)
    header = top.groupBy("file_name").agg(
        F.min_by(F.when(first == "Series Name", F.col("cells")), F.when(first == "Series Name", F.col("ln"))).alias("hcells"),
        F.min(F.when(first == "Series Name", F.col("ln"))).alias("header_ln"),
        F.max((first == "Frequency").cast("int")).alias("has_freq"),
    )
    chosen = header.filter(F.col("header_ln").isNotNull() & (F.col("has_freq") == 1)).select(
        "file_name", "header_ln", F.array_position("hcells", F.lit(name)).alias("col_pos")
    ).filter(F.col("col_pos") > 0)
    data = rows.filter(first.rlike(r"^[0-9]+$")).join(chosen, "file_name").filter(F.col("ln") > F.col("header_ln"))
    cell = F.try_element_at("cells", F.col("col_pos").cast("int"))
    parsed = data.select(
        "file_name", first.try_cast("int").alias("year"), _number(cell, strip_commas=False).alias("v")
    ).filter(F.col("v").isNotNull() & F.col("year").isNotNull())
    return parsed.groupBy("file_name", "year").agg(F.max("v").alias("production"))


def _pair_values(lines: DataFrame, prefix: str, first_line: int = 6) -> DataFrame:
    """``file_name``, ``label``, ``year`` and ``v`` of every year and value that follow a line's label."""
    rows = lines.filter(F.col("file_name").startswith(prefix) & (F.col("ln") >= first_line)).select(
        "file_name", split_cells(F.col("line"), unquote=False).alias("cells")
    ).filter(F.size("cells") >= 3)
    pair = lambda i: F.struct(F.element_at("cells", 2 * i).alias("y"), F.element_at("cells", 2 * i + 1).alias("cell"))
    pairs = F.transform(F.sequence(F.lit(1), F.floor((F.size("cells") - 1) / 2).cast("int")), pair)
    return rows.select("file_name", F.trim(F.regexp_replace(F.element_at("cells", 1), '"', "")).alias("label"), F.inline(pairs)).select(
        "file_name", "label", F.when(F.col("y").rlike(r"^[0-9]+$"), F.col("y").try_cast("int")).alias("year"), _number(F.col("cell")).alias("v")
    )


def _series_values(lines: DataFrame, prefix: str, header_lines: int = 10) -> DataFrame:
    """``file_name``, ``label``, ``year`` and ``v`` of every named column in exports with one series per column."""
    rows = lines.filter(F.col("file_name").startswith(prefix)).select("file_name", "ln", split_cells(F.col("line")).alias("cells"))
    first = F.try_element_at("cells", F.lit(1))
    names = F.when(first == "Series Name", F.struct("ln", "cells"))
    headers = rows.filter(F.col("ln") <= header_lines).groupBy("file_name").agg(
        F.min(names).alias("h"), F.max(first == "Frequency").alias("has_frequency")
    ).filter("h is not null and has_frequency")
    columns = headers.select("file_name", F.col("h.ln").alias("header_ln"), F.posexplode("h.cells").alias("pos", "label")).filter("pos > 0")
    data = rows.filter(first.rlike(r"^[0-9]+$")).select("file_name", "ln", first.try_cast("int").alias("year"), F.posexplode("cells").alias("pos", "cell"))
    return data.join(columns, ["file_name", "pos"]).filter("ln > header_ln").select(
        "file_name", "label", "year", _number(F.col("cell"), strip_commas=False).alias("v")
    )


def regional_production(lines: DataFrame) -> DataFrame:
    """Yearly production of every region in every export file, with its share of the file's world figure.

    Regions keep the names that their file gives them, so the same region can go by several names.
    """
    values = _wide_values(lines, WIDE_PREFIX).unionByName(_pair_values(lines, PAIRS_PREFIX)).unionByName(_series_values(lines, SERIES_PREFIX))
    figures = values.filter("label <> '' and year is not null and v is not null").groupBy("file_name", F.col("label").alias("region"), "year").agg(
        F.max("v").alias("production")
    ).withColumn("is_world", F.lower("region").contains("world"))
    world = F.max(F.when(F.col("is_world"), F.col("production"))).over(Window.partitionBy("file_name", "year"))
    return figures.withColumn("share_pct", F.try_divide(100 * F.col("production"), world))


def production_by_file(lines: DataFrame) -> DataFrame:
    """World production per export file and year, whatever the file's layout."""
    return wide_years_to_long(lines).unionByName(pairs_to_long(lines)).unionByName(named_series_extract(lines))


def annual_production(lines: DataFrame) -> DataFrame:
    """One production figure per year: the largest over all files and layouts."""
    return (
        production_by_file(lines)
        .groupBy("year")
        .agg(F.max("production").alias("production"))
    )


def annual_to_monthly(annual: DataFrame, granularity: str = "ANNUAL_FFILL") -> DataFrame:
    """Each annual value repeated on the first day of its twelve months."""
    months = annual.select("year", "production", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    return months.select(
        F.make_date(F.col("year"), F.col("m"), F.lit(1)).alias("month_start"),
        "production",
        F.lit(granularity).alias("granularity"),
    )
