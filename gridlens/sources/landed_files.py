"""Landed text files, stored one row per line as raw bytes.

Each file is decoded as UTF-8 when every one of its lines is valid UTF-8 and
as Windows-1252 otherwise, so the choice is made per file, not per line.  CSV
lines are split into all their cells, quoted ones with commas included; columns
are then found by header name or position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.encoding import decode_with_fallback, is_valid_utf8
from gridlens.functions.text import clean_label

UTF8 = "UTF-8"
CP1252 = "windows-1252"

# A cell with its comma: in quotes, where a doubled quote stands for one, or plain.
_CSV_CELL = r'("(?:[^"]++|"")*+"|[^,]*+),'


def file_encodings(lines: DataFrame) -> DataFrame:
    """Per file: the encoding used to decode it, and its number of lines."""
    return lines.groupBy("file_name").agg(
        F.when(F.bool_and(is_valid_utf8("line")), F.lit(UTF8)).otherwise(F.lit(CP1252)).alias("encoding"),
        F.count(F.lit(1)).alias("lines"),
    )


def decoded_lines(lines: DataFrame, file_names: Sequence[str] | None = None) -> DataFrame:
    """(file_name, line_no, text, encoding): every line decoded with its file's encoding."""
    if file_names is not None:
        lines = lines.where(F.col("file_name").isin(list(file_names)))
    encodings = file_encodings(lines).select("file_name", "encoding")
    joined = lines.join(encodings, "file_name")
    return joined.select(
        "file_name", "line_no",
        decode_with_fallback("line", F.col("encoding") == UTF8).alias("text"),
        "encoding",
    )


def csv_cells(text: Column | str) -> Column:
    """All cells of one CSV line as array<string> (blank cells are null)."""
    line = F.concat(F.col(text) if isinstance(text, str) else text, F.lit(","))

    def value(cell: Column) -> Column:
        inner = F.when(cell.rlike(r'(?s)^".*"$'), F.replace(
            F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))).otherwise(cell)
        return F.nullif(inner, F.lit(""))

    return F.transform(F.regexp_extract_all(line, F.lit(_CSV_CELL), F.lit(1)), value)


def is_blank(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(clean_label(c) == F.lit(""), F.lit(True))


def landed_csv(lines: DataFrame, file_name: str, header_line: int,
               lower_header: bool = False) -> DataFrame:
    """Rows of one landed CSV file after its header line.

    Lines up to ``header_line`` are skipped (blank ones included), the header's
    names are trimmed (and optionally lower-cased), and each later non-blank line
    becomes one row: (file_name, line_no, cells array<string>, header array<string>).

    One aggregate per file finds its encoding and its header line; that small
    result is joined back to the body lines, which are decoded and split once.
    """
    rows = lines.where(F.col("file_name") == file_name)
    per_file = rows.groupBy("file_name").agg(
        F.bool_and(is_valid_utf8("line")).alias("_utf8"),
        F.max(F.when(F.col("line_no") == header_line, F.col("line"))).alias("_header"))
    names = F.transform(csv_cells(decode_with_fallback("_header", F.col("_utf8"))),
                        lambda c: clean_label(c))
    if lower_header:
        names = F.transform(names, lambda c: F.lower(c))
    files = per_file.select("file_name", "_utf8", names.alias("header"))
    body = rows.where(F.col("line_no") > header_line).join(files, "file_name")
    text = decode_with_fallback("line", F.col("_utf8"))
    return (body.select("file_name", "line_no", "header", text.alias("text"))
                .where(~is_blank("text"))
                .select("file_name", "line_no", csv_cells("text").alias("cells"), "header"))


def cell(name: str) -> Column:
    """The cell under the header ``name``; a header without such a column is an error."""
    pos = F.array_position("header", F.lit(name)).cast("int")
    missing = F.raise_error(F.lit(f"the landed file has no column '{name}'")).cast("string")
    return F.when(pos > 0, F.get("cells", pos - 1)).otherwise(missing)


def cell_at(position: int) -> Column:
    """The cell at a 0-based position (null where the line is shorter)."""
    return F.get("cells", F.lit(position))


# One cell with the comma behind it: quoted, plain, or quoted and never closed.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+\z'
_ANY_CELL = r'"(?:[^"]++|"")*+"[^,]*+,|(?:[^",][^,]*+)?,|' + _OPEN_QUOTE
# The rest of a quoted cell that began on an earlier line, up to the next comma.
_QUOTE_REST = r'^(?:[^"]++|"")*+"[^,]*+,?'
BLOCK_LINES = 10_000


def _cells_with_comma(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_ANY_CELL), F.lit(0))


def _leaves_open(text: Column) -> Column:
    """Whether a quoted cell is still open at the end of a line that begins outside quotes."""
    return F.element_at(_cells_with_comma(text), -1).rlike("^" + _OPEN_QUOTE)


def _open_before(rows: DataFrame, keys: Sequence[str], order: str, opened: Column, out: str) -> DataFrame:
    """Whether a quotation is open before each row, if it is (``opened``) before the key's first row.

    Each row maps that state to the next: ``from_closed`` and ``from_open`` are what it leaves.
    The last row that leaves the same from both settles the state; those since then keep or flip it.
    """
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flips = (F.col("from_closed") & ~F.col("from_open")).cast("int")
    marked = rows.withColumn("_flips", F.coalesce(F.sum(flips).over(before), F.lit(0)))
    settled = F.when(F.col("from_closed") == F.col("from_open"),
                     F.struct(F.col("from_closed").alias("state"), F.col("_flips").alias("flips")))
    marked = marked.withColumn("_settled", F.last(settled, ignorenulls=True).over(before))
    state = F.coalesce(F.col("_settled.state"), opened)
    since = F.col("_flips") - F.coalesce("_settled.flips", F.lit(0))
    return marked.withColumn(out, state != (since % 2 == 1)).drop("_flips", "_settled")


def csv_records(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, text): decoded CSV records, each with the line it starts on.

    A quoted cell may span lines; its record is their text joined by line feeds.  Lines are told apart
    in blocks: what a block does to an open quotation is a small row of its own, so no
    file is read by one task.  Only the lines of one record come together.
    """
    decoded = decoded_lines(lines).select("file_name", "line_no", "text")
    rest = F.regexp_replace("text", _QUOTE_REST, "")
    closes = F.col("text").rlike(_QUOTE_REST)
    marked = decoded.select(
        "*", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), _leaves_open(F.col("text")).alias("from_closed"),
        F.when(closes, _leaves_open(rest)).otherwise(F.lit(True)).alias("from_open"))
    in_block = ["file_name", "block"]
    # Each block's effect, worked out from its last line for both states before it.
    ends = marked
    for name, opened in (("closed", False), ("open", True)):
        ends = _open_before(ends, in_block, "line_no", F.lit(opened), f"before_{name}")
    after = {n: F.when(F.col(f"before_{n}"), F.col("from_open")).otherwise(F.col("from_closed")) for n in ("closed", "open")}
    blocks = ends.groupBy(*in_block).agg(*(F.max_by(after[n], "line_no").alias(f"from_{n}") for n in after))
    blocks = _open_before(blocks, ["file_name"], "block", F.lit(False), "opened").select(*in_block, "opened")
    joined = ends.join(blocks, in_block)
    inside = F.when(F.col("opened"), F.col("before_open")).otherwise(F.col("before_closed"))
    starts = joined.select(*in_block, "line_no", "text", F.when(~inside, F.col("line_no")).alias("start"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = starts.groupBy(*in_block).agg(F.max("start").alias("last")).select(*in_block, F.max("last").over(earlier).alias("carried"))
    so_far = Window.partitionBy(*in_block).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = starts.join(last, in_block).select(
        "file_name", F.coalesce(F.max("start").over(so_far), "carried").alias("start"), "line_no", "text")
    records = placed.groupBy("file_name", "start").agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
    return records.select("file_name", F.col("start").alias("line_no"),
                          F.array_join(F.col("lines.text"), "\n").alias("text"))


def record_cells(records: DataFrame) -> DataFrame:
    """(file_name, line_no, position, cell): the cells of CSV records, untrimmed; empty ones are ''."""
    def value(piece: Column) -> Column:
        cell = F.left(piece, F.length(piece) - 1)
        quoted = F.regexp_extract(cell, r'^"((?:[^"]++|"")*+)"?([^,]*+)', 1)
        tail = F.when(cell.rlike("^" + _OPEN_QUOTE), F.lit("")).otherwise(
            F.regexp_extract(cell, r'^"(?:[^"]++|"")*+"([^,]*+)\z', 1))
        return F.when(cell.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), tail)).otherwise(cell)

    return records.where("text != ''").select("file_name", "line_no", F.posexplode(
        F.transform(_cells_with_comma(F.col("text")), value)).alias("position", "cell"))
