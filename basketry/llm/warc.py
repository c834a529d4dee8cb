"""WARC files of web pages, and an audit that finds where two replicas differ.

A page is one resource record.  For the audit every record is hashed; records
form ranges of their file by offset, ranges form larger ranges, and so on up to
one root per file.  Replicas are compared root first, and only ranges whose
hashes differ are opened.  A range ends after a record whose own hash says so,
not at a fixed offset, so a record that grew or shrank changes its own range
and none of those after it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.staging import staged

_END = "\r\n\r\n"  # ends each record; the next one begins with the version line
_VERSION = "WARC/1.1\r\n"
_LEVELS = 4  # of ranges; the last is the whole file
_NODE = "file string, level int, offset long, length long, above long, page_id long, sha256 string"


def write_warc(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC files, one per partition.

    A null page is an empty block, a null url an empty header value.  Line
    breaks in a url become spaces.
    """
    block = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    record_id = F.sha2(F.concat_ws("\n", F.col("page_id").cast("string"), url, block), 256)
    header = F.concat(
        F.lit(_VERSION), F.lit("WARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:"), record_id,
        F.lit(">\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Page-ID: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END))
    (pages.select(F.concat(header, block).alias("value"))
     .write.option("lineSep", _END).option("compression", compression).text(path))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Text between version lines, hashed, in file order: a record, or part of one that quotes a version line.

    ``whole`` is the length that its header declares for the record.
    """
    lines = spark.read.option("lineSep", _VERSION).text(path).withColumn("header", F.substring_index("value", _END, 1))
    declared = F.regexp_extract("header", r"(?i)(?:\A|\n)Content-Length: *(\d{1,18})(?:\r|\z)", 1).try_cast("long")
    return (lines.select(
        F.regexp_extract("_metadata.file_name", r"^part-\d+", 0).alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.octet_length("value").cast("long").alias("length"),
        (len(_VERSION) + F.octet_length("header") + declared + 2 * len(_END)).alias("whole"),
        F.regexp_extract("header", r"WARC-Page-ID: (\d+)", 1).try_cast("long").alias("page_id"), F.sha2("value", 256).alias("sha256"))
        .repartition("file").sortWithinPartitions("file", "block", "at").drop("block", "at"))


def _records(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """(file, offset, length, page_id, sha256) of each record, from pieces in file order.

    Pieces that together have the length declared by the first are one record.
    Where no number of pieces fits, the length or the text is damaged, and the
    first piece stands alone.
    """
    waiting, file, offset, have = [], None, 0, 0  # pieces without a record yet, and their length

    def settled(at_end: bool) -> Iterator[tuple]:
        """Records that the waiting pieces make up; what may still go on is left waiting, unless the file ends."""
        nonlocal offset, have
        while waiting and (at_end or have >= (waiting[0][1] or 0)):
            whole, total, parts = waiting[0][1], 0, 0
            while parts < len(waiting) and total < (whole or 0):
                total += waiting[parts][0]
                parts += 1
            if total != whole:
                parts = 1
            length, hashes = sum(p[0] for p in waiting[:parts]), [p[3] for p in waiting[:parts]]
            yield (file, offset, length, waiting[0][2], hashes[0] if parts == 1 else hashlib.sha256("".join(hashes).encode()).hexdigest())
            offset, have = offset + length, have - length
            del waiting[:parts]

    for name, length, whole, page_id, sha256 in pieces:
        if name != file:
            yield from settled(at_end=True)
            file, offset = name, length
            if length:  # text before the first version line, as damage can leave it
                yield file, 0, length, None, sha256
        else:
            waiting.append((length + len(_VERSION), whole, page_id, sha256))
            have += length + len(_VERSION)
            yield from settled(at_end=False)
    yield from settled(at_end=True)


def _nodes(records: Iterator[tuple], fanout: int) -> Iterator[tuple]:
    """Every record (level 0) and every range above it, with the offset at which its enclosing range begins."""
    ranges: list[list] = []  # per level: where the open range begins and ends, and its hash so far
    file = None

    def closed(level: int) -> tuple:
        start, end, digest = ranges[level]
        sha256, above = digest.hexdigest(), None
        ranges[level] = None
        if level < _LEVELS:
            above = entered(level + 1, start, end, sha256)
        return file, level, start, end - start, above, None, sha256

    def entered(level: int, start: int, end: int, sha256: str) -> int:
        ranges[level] = ranges[level] or [start, end, hashlib.sha256()]
        ranges[level][1] = end
        ranges[level][2].update(sha256.encode())
        return ranges[level][0]

    for name, offset, length, page_id, sha256 in records:
        if name != file:
            yield from (closed(level) for level in range(1, _LEVELS + 1) if ranges and ranges[level])
            file, ranges = name, [None] * (_LEVELS + 1)
        yield file, 0, offset, length, entered(1, offset, offset + length, sha256), page_id, sha256
        level = 1
        while level < _LEVELS and int(sha256, 16) % fanout**level == 0:
            yield closed(level)
            level += 1
    yield from (closed(level) for level in range(1, _LEVELS + 1) if ranges and ranges[level])


def merkle_tree(spark: SparkSession, path: str, fanout: int = 64) -> DataFrame:
    """Hashes of all records in ``path`` (level 0) and of ranges of about ``fanout`` parts each, up to whole files.

    Columns: file (the part number in its name), level, offset in the
    uncompressed file, length, above (offset of the enclosing range), page_id,
    sha256.  Tasks go through the hashes of a file in order and hold no more
    than the ranges open at that point.
    """
    pieces = _pieces(spark, path)

    def tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        made = []
        for node in _nodes(_records(rows), fanout):
            made.append(node)
            if len(made) == 10_000:
                yield _batch(made)
                made = []
        yield _batch(made)

    return pieces.mapInArrow(tree, _NODE)


def _batch(nodes: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    columns = list(zip(*nodes)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in _NODE.split(", ")])


def _only_here(side: DataFrame, other: DataFrame) -> DataFrame:
    """Nodes of ``side`` whose hash isn't in the same file of ``other``, or is there fewer times."""
    copies = Window.partitionBy("file", "sha256").orderBy("offset")
    side, other = (x.withColumn("copy", F.row_number().over(copies)) for x in (side, other))
    return side.join(other.select("file", "sha256", "copy"), ["file", "sha256", "copy"], "left_anti").drop("copy")


def audit(spark: SparkSession, path: str, replica: str, fanout: int = 64) -> DataFrame:
    """Records that differ between two copies of the same WARC files.

    Returns file, offset, replica_offset, page_id, sha256 and replica_sha256.
    A changed record is one row, also if its length changed; the columns of a
    side that lacks the record are null.  If the damage hit the page's number,
    its two versions are two rows.  Equal copies give no rows.
    """
    trees = [staged(merkle_tree(spark, p, fanout), "tree") for p in (path, replica)]
    differing: list[DataFrame] = []
    for level in range(_LEVELS, -1, -1):
        sides = [t.where(F.col("level") == level) for t in trees]
        if differing:
            sides = [s.join(d.select("file", F.col("offset").alias("above")), ["file", "above"], "left_semi")
                     for s, d in zip(sides, differing)]
        differing = [staged(_only_here(a, b), "differing") for a, b in (sides, sides[::-1])]
    same_page = Window.partitionBy("file", "page_id").orderBy("offset")
    own, other = (d.select("file", "offset", "page_id", "sha256", F.row_number().over(same_page).alias("n")).alias(name)
                  for d, name in zip(differing, ("own", "other")))
    paired = own.join(other, (F.col("own.file") == F.col("other.file")) & (F.col("own.n") == F.col("other.n"))
                      & (F.coalesce("own.page_id", F.lit(-1)) == F.coalesce("other.page_id", F.lit(-1))), "full")
    return paired.select(F.coalesce("own.file", "other.file").alias("file"), "own.offset", F.col("other.offset").alias("replica_offset"),
                         F.coalesce("own.page_id", "other.page_id").alias("page_id"), "own.sha256",
                         F.col("other.sha256").alias("replica_sha256"))
