"""Typed CSV scans with normalised header names."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.session import cut_lineage

# Marker that never occurs in data: keeps a quoted "" as an empty string
# while an unquoted empty field still reads as NULL.
UNUSED_NULL_MARKER = "\u0001\u0002NULL\u0002\u0001"


def normalise_name(name: str) -> str:
    """Lower-case, with every character outside a-z, 0-9 and _ replaced by _."""
    return re.sub(r"[^a-z0-9_]", "_", name.lower())


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field in the CSV files at ``path`` holds a line break.

    Doubled quotes come in pairs, so a line with an odd number of quote
    characters opens or closes a field that continues on another line. One
    splittable pass over the text, stopping at the first such line.
    """
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.regexp_replace("value", '"', ""))
    return lines.filter(F.pmod(quotes, F.lit(2)) == 1).limit(1).count() > 0


#: How a CSV file is parsed, whether Spark reads it or a column of records.
PARSE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": UNUSED_NULL_MARKER,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
#: Fields that are closed, then one that is not. A quote within an unquoted field is plain text.
OPEN_FIELD = re.compile(r'(?:(?:"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]|"")*+')
SPLIT_BYTES = 32 << 20


def csv_reader(
    spark: SparkSession, schema: T.StructType | None = None, failfast: bool = True, multiline: bool = True
):
    """A CSV reader with the project's quoting and NULL conventions.

    ``multiline`` parsing makes each file a single task; ``read_csv`` cuts files
    whose fields span lines into records instead.
    """
    reader = (
        spark.read.options(**PARSE_OPTIONS)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", multiline)
        .option("mode", "FAILFAST" if failfast else "PERMISSIVE")
    )
    return reader.schema(schema) if schema is not None else reader


def _file_lines(spark: SparkSession, path: str) -> RDD:
    """(offset, line) of the files at ``path``, in order; only LF ends a line."""
    return spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={
            "mapreduce.input.fileinputformat.inputdir": path.replace("\\", "\\\\").replace(",", "\\,"),
            "mapreduce.input.fileinputformat.split.maxsize": str(SPLIT_BYTES),
            "textinputformat.record.delimiter": "\n",
        },
    )


def _goes_on(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``; ``inside``: whether one was open before it."""
    if '"' not in line:
        return inside
    return OPEN_FIELD.fullmatch('"' + line if inside else line) is not None


def _line_ends(lines: Iterator[tuple[int, str]]) -> Iterator[tuple[bool, bool, bool, bool]]:
    """Whether these lines begin a file, and what holds after them.

    A field is open if none was before; a field is open if one was before; in that
    case, whether a record ended in between.
    """
    first, outside, inside, ended = None, False, True, False
    for offset, line in lines:
        first = offset if first is None else first
        same = inside == outside
        outside = _goes_on(line, outside)
        inside = outside if same else _goes_on(line, inside)
        ended = ended or not inside
    yield first == 0, outside, inside, ended


def _join_lines(
    part: int, lines: Iterator[tuple[int, str]], opened: int | None, crlf: bool
) -> Iterator[tuple[int | None, int, str]]:
    """(None, part, record) of each record within these lines, header left out.

    ``opened`` is the part in which a record began that goes on here. Pieces of
    records that cross parts come with that number in the first place.
    """
    held, inside, header = [], opened is not None, False
    for offset, line in lines:
        header = header or offset == 0
        # As Spark's own reader does, CR LF becomes LF in files whose lines end so.
        held.append(line[:-1] if crlf and line.endswith("\r") else line)
        inside = _goes_on(line, inside)
        if inside:
            continue
        record = "\n".join(held)
        held = []
        if opened is not None:
            yield opened, part, record
            opened = None
        elif record and header:
            header = False
        elif record:
            yield None, part, record
    if held:
        yield part if opened is None else opened, part, "\n".join(held)


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The records of CSV files whose quoted fields span lines, one a row in ``value``; no headers.

    Every task reads one stretch of a file. A first pass tells whether a
    stretch begins inside a field; a second joins lines to records. Only
    records that cross stretches, one for each at most, are put together by a shuffle.
    None if CR alone ends the lines: such files can't be cut.
    """
    lines = _file_lines(spark, path)
    head = lines.map(lambda x: (x[1].find("\r"), len(x[1]))).first()
    if 0 <= head[0] < head[1] - 1:
        return None
    crlf, opened, starts = head[0] >= 0, None, []
    for part, (new_file, outside, inside, ended) in enumerate(lines.mapPartitions(_line_ends).collect()):
        opened = None if new_file else opened
        starts.append(opened)
        if not (outside if opened is None else inside):
            opened = None
        elif opened is None or ended:
            opened = part
    joined = lines.mapPartitionsWithIndex(lambda part, rows: _join_lines(part, rows, starts[part], crlf))
    pieces = cut_lineage(spark.createDataFrame(joined, "opened int, part int, value string"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("part", "value"))), lambda x: x["value"])
    crossing = pieces.where("opened IS NOT NULL").groupBy("opened").agg(F.array_join(in_order, "\n").alias("value"))
    return pieces.where("opened IS NULL").select("value").union(crossing.select("value"))


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the CSV files at ``path`` (read with Spark)."""
    first = spark.read.option("header", True).option("escape", '"').csv(path)
    return list(first.columns)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool | None = None
) -> DataFrame:
    """Typed UTF-8 CSV scan: header skipped, columns taken by position from ``schema``.

    Column names come from the header, normalised by ``normalise_name``.
    An unquoted empty field is NULL, a quoted empty string stays empty, and a
    value that does not parse as its column type fails the read. Without a
    schema every column is read as text. Files are split across tasks, also if
    quoted fields span lines (checked first when ``multiline`` is None).
    """
    names = [normalise_name(n) for n in header_names(spark, path)]
    if schema is None:
        fields = [T.StructField(n, T.StringType()) for n in names]
    else:
        if len(schema.fields) != len(names):
            raise ValueError(f"{path}: header has {len(names)} columns, schema {len(schema.fields)}")
        fields = [T.StructField(n, f.dataType) for n, f in zip(names, schema.fields)]
    if multiline is None:
        multiline = spans_lines(spark, path)
    records = read_records(spark, path) if multiline else None
    if records is None:
        return csv_reader(spark, T.StructType(fields), multiline=multiline).csv(path)
    layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    options = {**PARSE_OPTIONS, "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST"}
    return records.select(F.from_csv("value", layout, options).alias("record")).select("record.*")
