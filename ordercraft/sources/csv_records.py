"""Records of large CSV files whose fields may hold line breaks, read by many tasks.

Spark splits a file into byte ranges and hands each task whole lines, but cannot know
whether a range begins inside a quoted field.  So a first pass works out, for every range,
where it ends if it begins outside and if it begins inside one; chaining these answers
along each file tells how every range really begins.  The second pass puts lines together
into records.  Only the pieces of records that lie across two ranges are moved.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# functions travel to executors by value, so only the Spark driver imports the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quoted field's text up to its closing quote; doubled quotes stand for one.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_CLOSES = re.compile(f'{_QUOTED}"[^,]*,?')
_LEFT_OPEN = re.compile(f'(?:,|[^",][^,]*+,|"{_QUOTED}"[^,]*+,)*+"{_QUOTED}\\Z')


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is still open after ``line``, given whether one was before it."""
    at = 0
    if inside:
        closing = _CLOSES.match(line)
        if not closing:
            return True
        if not closing[0].endswith(","):
            return False
        at = closing.end()
    return _LEFT_OPEN.match(line, at) is not None


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with a number for their file and the byte at which their range starts."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias("split"),
    )


def _by_range(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.StringArray]]:
    """The lines of a batch, parted where the next range begins."""
    files, ranges = batch.column("file").to_numpy(), batch.column("range").to_numpy()
    edges = [0, *(((files[1:] != files[:-1]) | (ranges[1:] != ranges[:-1])).nonzero()[0] + 1).tolist(), len(files)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield (int(files[a]), int(ranges[a])), batch.column("value").slice(a, b - a)


def _ranges_inside(lines: DataFrame) -> frozenset[tuple[int, int]]:
    """The ranges that begin inside a quoted field."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: dict[tuple[int, int], tuple[bool, bool]] = {}
        for batch in batches:
            for key, values in _by_range(batch):
                outside, inside = ends.get(key, (False, True))
                for line in values.filter(pc.match_substring(values, '"')).to_pylist():
                    outside, inside = ends_inside(line, outside), ends_inside(line, inside)
                ends[key] = outside, inside
        rows = [(*key, *own) for key, own in ends.items()]
        types = (pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["file", "range", "outside", "inside"])

    # one row per range of usually 128 MB
    found = lines.where("split").mapInArrow(follow, "file long, range long, outside boolean, inside boolean").collect()
    begin, file, inside = set(), None, False
    for row in sorted(found):
        inside = inside and row["file"] == file
        file = row["file"]
        if inside:
            begin.add((file, row["range"]))
        inside = row["inside"] if inside else row["outside"]
    return frozenset(begin)


def csv_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """(record) of every CSV file under ``path``: its text without the line end, the header left out.

    Fields are parted by commas and may be quoted, quotes inside them doubled.  Blank
    lines between records are skipped.  A file whose first record is not ``header``
    fails the read.
    """
    lines = _lines(spark, path)
    begin_inside = _ranges_inside(lines)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, inside, place = None, False, "whole"
        parts: list[str] = []
        cut: list[tuple] = []

        def out(records: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            """Whole records, and rows of (record, file, range, place) for the parts of cut ones."""
            columns = zip(*rows) if rows else [[]] * 4
            texts, *keys = (pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string())))
            none = [pa.nulls(len(records), k.type) for k in keys]
            columns = [pa.concat_arrays(x) for x in ([records, texts], *([n, k] for n, k in zip(none, keys)))]
            return pa.RecordBatch.from_arrays(columns, ["record", "file", "range", "place"])

        def finish() -> None:
            """What a range leaves open goes on in the next one."""
            if parts:
                cut.append(("\n".join(parts), *own, "middle" if place == "end" else "start"))
                parts.clear()

        for batch in batches:
            for key, values in _by_range(batch):
                first = key != own and key[1] == 0
                if key != own:
                    finish()
                    own, inside = key, key in begin_inside
                    place = "end" if inside else "whole"
                quoted = pc.match_substring(values, '"').to_numpy(zero_copy_only=False)
                alone, made = ~quoted, []
                at = 0
                # only lines with quotes can open or close a field
                for mark in [*quoted.nonzero()[0].tolist(), len(values)]:
                    if inside:
                        parts += values.slice(at, mark - at).to_pylist()
                        alone[at:mark] = False
                    if mark == len(values):
                        break
                    line = values[mark].as_py()
                    inside = ends_inside(line, inside)
                    parts.append(line)
                    if not inside:
                        record = "\n".join(parts)
                        parts.clear()
                        if place == "end":
                            cut.append((record, *own, place))
                        else:
                            made.append(record)
                        place = "whole"
                    at = mark + 1
                if first:
                    text = values[0].as_py() if alone[0] else made.pop(0) if made else parts[0]
                    alone[0] = False
                    if next(csv.reader(text.removesuffix("\r").splitlines(True)), []) != header:
                        raise ValueError(f"a file has another header than {header}: {text[:500]}")
                records = pa.concat_arrays([values.filter(pa.array(alone)), pa.array(made, pa.string())])
                yield out(records, cut)
                cut.clear()
        finish()
        if cut:
            yield out(pa.array([], pa.string()), cut)

    found = lines.select("value", "file", "range").mapInArrow(assemble, "record string, file long, range long, place string")
    if begin_inside:
        # a few parts for each range: every start begins a record that later ranges continue
        order = Window.partitionBy("file").orderBy("range", F.col("place") == "start")
        number = F.count_if(F.col("place") == "start").over(order)
        cut = found.where("place is not null").withColumn("number", number).groupBy("file", "number").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("range", "record"))), lambda p: p["record"]), "\n").alias("record")
        )
        found = found.where("place is null").select("record").unionByName(cut.select("record"))
    return found.select(F.regexp_replace("record", "\r$", "").alias("record")).where("record <> ''")
