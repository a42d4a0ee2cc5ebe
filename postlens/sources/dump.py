"""The XML dump: cut into row records in parallel, check and parse them.

A dump file is a ``<posts>`` document holding self-closing ``<row .../>``
elements whose data sits in attributes. A *record* is every span from
``<row`` to the next ``/>``, scanning each file from the start; a record
may cross lines or share one with others.

Cutting is sequential in principle (whether a line starts inside a record
depends on the lines before it) but it parallelises: a line holding either
token leaves the scan in a state that depends on that line alone (after its
last ``<row``, is there a ``/>``?), and a line holding neither passes the
state through. So each line's entry state is the exit state of the last
line with a token before it, found with a block-wise scan
(:func:`postlens.operators.scan.prefix_scans`) instead of one task per file.

Only a few numbers per line take part in that scan; the text stays where it is
read. Lines that one task reads one after the other form a *run*, and a record's
number is that of the run's first record plus its place in the run. Runs are few (about
one for each split of a file), so they are broadcast. Only the text of lines
that share a record with another line is shuffled.

Records are parsed with Spark's ``from_xml`` in permissive mode: a record
that is not well-formed XML is flagged instead of failing the job, and it
never hides the records after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import scan
from postlens.operators.scan import prefix_before, prefix_scans
from postlens.schema import TEXT_COLUMNS
from postlens.sources.tables import Stage

START, END = "<row", "/>"
# One record inside a line: from <row to the first /> after it, or to the end
# of the line when the record continues on the next line.
RECORD_IN_LINE = r"(?s)<row.*?(?:/>|\z)"
# The text of a line up to and including its first />.
UP_TO_FIRST_END = r"(?s)^(.*?/>)"
# The text of a line after its first />.
AFTER_FIRST_END = f"substr(text, length(regexp_extract(text, '{UP_TO_FIRST_END}', 1)) + 1)"
# Tables of at most so many rows (some 100 bytes each) are sent to all executors.
BROADCAST_ROWS = 1_000_000
# An attribute name with its quoted value, matched left to right.
ATTRIBUTE = r"""\s([^\s=/<>"']+)\s*=\s*(?:"[^"]*"|'[^']*')"""

CORRUPT = "_corrupt_record"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}


def attribute_schema(names: list[str] = TEXT_COLUMNS) -> T.StructType:
    """from_xml schema reading the given attributes as text, plus the corrupt flag."""
    return T.StructType(
        [T.StructField(f"_{n}", T.StringType(), True) for n in names]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )


def read_dump_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Dump files as (file, line_no, text), exact 1-based line numbers.

    Files are read as text in parallel splits; a line's number is the count
    of lines in the earlier splits of its file plus its index in its split.
    """
    raw = spark.read.option("wholetext", "false").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("text"),
    )
    splits = raw.groupBy("file", "_split").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first")
    )
    numbered = prefix_before(splits, "_split", "_lines", "sum", "_before", partition=["file"], block=1 << 40)
    # One row for each split of a file, so the lines needn't move.
    return raw.join(F.broadcast(numbered), ["file", "_split"]).select(
        "file",
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "text",
    )


def _line_states(lines: DataFrame, order: str | None, stage: Stage) -> DataFrame:
    """What the lines before it tell about each line, without its text.

    ``entry``: it starts inside a record, which began on ``start_line``;
    ``misread``: so much so that its first ``<row`` starts no record; ``opens``: its last
    record goes on after it; ``n`` records start on it, ``before`` of them on earlier lines
    of its file (``dump_before``: of the dump). ``row`` is its place in its task.
    """
    t = F.col("text")
    has_start, has_end = F.instr(t, START) > 0, F.instr(t, END) > 0
    exit_open = has_start & (F.instr(F.substring_index(t, START, -1), END) == 0)
    early = F.instr(F.substring_index(t, END, 1), START) > 0
    marked = lines.select(
        "file", "line_no", *([order] if order else []),
        F.monotonically_increasing_id().alias("row"),
        has_end.alias("_he"),
        F.when(has_start | has_end, exit_open).alias("_exit"),
        early.alias("_early"),
        F.regexp_count(t, F.lit(RECORD_IN_LINE)).cast("long").alias("_n"),
        F.when(early & has_end, F.regexp_count(F.expr(AFTER_FIRST_END), F.lit(RECORD_IN_LINE))).cast("long").alias("_n_after"),
        F.expr(f"line_no div {scan.DEFAULT_BLOCK}").alias("_blk"),
    )
    marked = stage(marked, "marks")  # the scans read it several times, the text only once
    # Both scans share the block column and (never null) keys, so the rows are
    # shuffled by (file, block) once and stay partitioned that way.
    entered = prefix_scans(marked, "line_no", [("_exit", "last", "entry")], partition=["file"], null_safe=False)
    entered = entered.withColumn("entry", F.coalesce("entry", F.lit(False)))
    entered = entered.withColumn("misread", F.col("entry") & F.col("_early")).withColumn(
        "opens", F.coalesce("_exit", F.lit(False)) & (F.col("_he") | ~F.col("entry"))
    )
    entered = entered.withColumn("n", F.when(F.col("misread"), F.coalesce("_n_after", F.lit(0))).otherwise(F.col("_n")))
    states = prefix_scans(
        entered.withColumn("_open_line", F.when(F.col("opens"), F.col("line_no"))), "line_no",
        [("_open_line", "last", "start_line"), ("n", "sum", "before")], partition=["file"], null_safe=False,
    )
    if order:
        states = prefix_before(states, order, "n", "sum", "dump_before")
    else:
        states = states.withColumn("dump_before", F.lit(None).cast("long"))
    return states.select(
        "file", F.col("line_no").cast("long").alias("line_no"), "row", "entry", "misread", "opens", "start_line", "n",
        F.coalesce("before", F.lit(0)).alias("before"), F.coalesce("dump_before", F.lit(0)).alias("dump_before"),
    )


def _runs(states: DataFrame) -> DataFrame:
    """Runs of consecutive lines that one task reads one after the other: the numbers of
    records before each, in its file, in the dump and in its task."""
    runs = states.groupBy("file", (F.col("row") - F.col("line_no")).alias("run")).agg(
        F.min("row").alias("first"),
        (F.max("row") - F.min("row") + 1 == F.count(F.lit(1))).alias("whole"),
        F.min("before").alias("before"), F.min("dump_before").alias("dump_before"), F.sum("n").alias("n"),
    )
    # The upper bits of a row's place name its task.
    task = F.shiftright("first", 33)
    earlier = Window.partitionBy(task).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    in_task = F.shiftleft(task, 33) + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    return runs.select("file", "run", "whole", "before", "dump_before", in_task.alias("in_task"))


def _items(misread: str) -> Column:
    """The records that start on a line, the last one perhaps unfinished."""
    own = F.when(F.col(misread) & (F.instr("text", END) == 0), F.lit("")).when(F.col(misread), F.expr(AFTER_FIRST_END))
    return F.regexp_extract_all(own.otherwise(F.col("text")), F.lit(RECORD_IN_LINE), 0)


def _spanning_records(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Records that cross lines, from ``lines`` with their flag ``misread``."""
    t = F.col("text")
    # By their own text, most lines can't share a record with another: they don't move.
    may_share = (
        F.col("misread") | (F.instr(F.substring_index(t, END, 1), START) == 0) | (F.instr(F.substring_index(t, START, -1), END) == 0)
    )
    shared = lines.where(may_share).join(states.where("entry or opens").drop("misread"), ["file", "line_no"])
    has_end = F.instr(t, END) > 0
    none = F.lit(None).cast("long")
    tail = F.struct(
        F.col("start_line").cast("long").alias("start"), F.when(has_end, F.regexp_extract(t, UP_TO_FIRST_END, 1)).otherwise(t).alias("piece"),
        has_end.alias("closes"), none.alias("seq"), none.alias("dump_pos"),
    )
    opener = F.struct(
        F.col("line_no").alias("start"), F.try_element_at(_items("misread"), F.lit(-1)).alias("piece"),
        F.lit(False).alias("closes"), (F.col("before") + F.col("n")).alias("seq"), (F.col("dump_before") + F.col("n") - 1).alias("dump_pos"),
    )
    pieces = shared.select(
        "file", "line_no", F.explode(F.array_compact(F.array(F.when(F.col("entry"), tail), F.when(F.col("opens"), opener)))).alias("p")
    ).select("file", "line_no", "p.*")
    records = pieces.groupBy("file", "start").agg(
        F.max("closes").alias("closed"), F.max("seq").alias("seq"), F.max("dump_pos").alias("dump_pos"),
        F.array_sort(F.collect_list(F.struct("line_no", "piece"))).alias("parts"),
    )
    return records.where("closed").select(
        "file", "seq", F.col("start").alias("line_no"), F.concat_ws("\n", F.transform("parts", lambda p: p["piece"])).alias("record"), "dump_pos"
    )


def cut_records(lines: DataFrame, order: str | None = None) -> DataFrame:
    """Row records of dump lines (file, line_no, text).

    Returns (file, seq, line_no, record, bytes) plus ``dump_pos`` when
    ``order`` names a column ordering all lines of the dump (e.g. a global
    line id): the record's 0-based position in the whole dump.

    ``lines`` should come straight from files or a stored table, in any order. Where they
    follow no order at all (more than ``BROADCAST_ROWS`` runs), or that many records were
    never closed, their text is shuffled once. A first pass over the lines runs at once.
    """
    stage = Stage(lines.sparkSession, "cut_records")
    states = stage(_line_states(lines, order, stage), "states")
    runs = stage(_runs(states), "runs")
    misread = states.where("misread").select("file", "line_no", "misread")
    torn, count = runs.agg(F.count_if(~F.col("whole")), F.count(F.lit(1))).first()
    inside, open_lines = states.agg(F.count_if("misread"), F.count_if("opens")).first()
    text = lines.select("file", F.col("line_no").cast("long").alias("line_no"), "text")
    if torn or max(count, inside) > BROADCAST_ROWS:
        flagged = text.join(states.select("file", "line_no", "misread", "before", "dump_before"), ["file", "line_no"])
        found = flagged.select("file", "line_no", "before", "dump_before", F.posexplode(_items("misread")).alias("i", "record"))
    else:
        placed = text.withColumn("run", F.monotonically_increasing_id() - F.col("line_no"))
        flagged = placed.join(F.broadcast(misread), ["file", "line_no"], "left").withColumn("misread", F.coalesce("misread", F.lit(False)))
        found = flagged.select("file", "line_no", "run", F.explode(_items("misread")).alias("record"))
        found = found.withColumn("place", F.monotonically_increasing_id()).join(F.broadcast(runs), ["file", "run"], "left")
        unstable = F.raise_error(F.lit("dump lines came in another order when read again; store them as a table first"))
        found = found.withColumn("i", F.coalesce(F.col("place") - F.col("in_task"), unstable.cast("long")))
    found = found.where(F.endswith("record", F.lit(END))).select(
        "file", (F.col("before") + F.col("i") + 1).alias("seq"), "line_no", "record", (F.col("dump_before") + F.col("i")).alias("dump_pos")
    )
    if open_lines:
        found = found.unionByName(_spanning_records(flagged.select("file", "line_no", "text", "misread"), states))
    return found.select(
        "file", "seq", "line_no", "record", F.octet_length("record").cast("bigint").alias("bytes"), *(["dump_pos"] if order else []),
    )


def parse_records(records: DataFrame, names: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Add ``well_formed`` and the named attributes (XML-decoded text, null
    when absent) to records. One ``from_xml`` per record."""
    # The parse runs inside a generator, so a later filter on its fields
    # reads the generated columns instead of repeating the parse.
    parsed = records.select(
        *records.columns, F.inline(F.array(F.from_xml("record", attribute_schema(names), XML_OPTIONS)))
    )
    return parsed.select(
        *records.columns,
        F.col(CORRUPT).isNull().alias("well_formed"),
        *[F.col(f"_{n}").alias(n) for n in names],
    )


def scan_xml_records(lines: DataFrame) -> DataFrame:
    """(file, seq, line_no, record, bytes, well_formed) for every record."""
    return parse_records(cut_records(lines), []).select(
        "file", "seq", "line_no", "record", "bytes", "well_formed"
    )


def parse_xml_attributes(lines: DataFrame) -> DataFrame:
    """(file, seq, Id..FavoriteCount) for each well-formed record, as text."""
    return (
        parse_records(cut_records(lines))
        .where("well_formed")
        .select("file", "seq", *TEXT_COLUMNS)
    )


def split_bad_records(lines: DataFrame) -> DataFrame:
    """(file, line_no, seq, record) for each record that is not well-formed."""
    return (
        parse_records(cut_records(lines), [])
        .where(~F.col("well_formed"))
        .select("file", "line_no", "seq", "record")
    )


def xml_attribute_inventory(lines: DataFrame) -> DataFrame:
    """(attribute, records): every attribute name in well-formed records and
    how many records carry it."""
    good = parse_records(cut_records(lines), []).where("well_formed")
    names = good.select(F.explode(F.regexp_extract_all("record", F.lit(ATTRIBUTE), 1)).alias("attribute"))
    return names.groupBy("attribute").agg(F.count(F.lit(1)).alias("records"))


def has_xml_forbidden_chars(c: Column) -> Column:
    """True when a text holds a character XML 1.0 cannot carry."""
    return c.rlike(r"[^\x{9}\x{A}\x{D}\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]")


def xml_attribute_text(c: Column) -> Column:
    """Escape a value for a double-quoted XML attribute, keeping tabs and
    line breaks as character references so readers restore them exactly."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, ref in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\t", "&#x9;"), ("\n", "&#xA;"), ("\r", "&#xD;")):
        out = F.replace(out, F.lit(raw), F.lit(ref))
    return out


def row_element(columns: list[str]) -> Column:
    """A self-closing <row .../> with one attribute per non-null column."""
    attrs = [
        F.when(F.col(c).isNotNull(), F.concat(F.lit(f' {c}="'), xml_attribute_text(F.col(c)), F.lit('"')))
        for c in columns
    ]
    return F.concat(F.lit("  <row"), F.concat_ws("", *attrs), F.lit(" />"))
