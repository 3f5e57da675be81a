"""Fixity audit of WARC replicas with Merkle trees.

Each record is a gzip member of its own, so damage to the stored bytes costs
the records it touches and no others. The stored bytes of every member of both
replicas are hashed, and so are the bytes between them that can't be read. The
ranges of a file make leaves, four at a time in the order of their offsets;
sixteen neighbouring leaves make a node, and so on up to one root. Two replicas
are equal, order included, if their roots are. If not, only children of nodes
that differ are compared, down to the leaves and the records in them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigon.llm.texts import map_batches, map_texts, stored

FANOUT = 16
RECORDS_PER_FILE = 5_000
BYTES_PER_FILE = 256 << 20
RANGES_PER_LEAF = 4
LEAVES_PER_FILE = 4_096  # the last one takes what is left
_MEMBER = b"\x1f\x8b\x08"  # how each gzip member begins
_GZIP = 31  # zlib's number for its format
_BLOCK = 1 << 14
_HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]+\r\n)*\r\n")
_RECORD_ID = re.compile(rb"\r\nWARC-Record-ID: *<urn:page:([^>\r\n]*)>", re.IGNORECASE)
_INDEX = "file int, record bigint, start bigint, length bigint, page_id string, readable boolean, hash string, copy bigint"


def pack_record(record: bytes) -> bytes:
    """``record`` as a gzip member that ends in a zero byte.

    The last byte is the highest one of the record's length. From 16 MiB on it
    may not be zero; an empty member then follows.
    """
    member = zlib.compress(record, wbits=_GZIP)
    return member if member[-1] == 0 else member + zlib.compress(b"", wbits=_GZIP)


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """``id`` and ``member`` (its gzipped resource record) of each page. Null urls and bodies are written empty."""
    body = F.coalesce(F.col(body_col), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), "[\\r\\n]+", " ")
    page = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    head = ["WARC/1.0", "WARC-Type: resource", F.concat(F.lit("WARC-Record-ID: <urn:page:"), page, F.lit(">")),
            F.concat(F.lit("WARC-Target-URI: "), url), "Content-Type: text/html",
            F.concat(F.lit("Content-Length: "), F.octet_length(body)), ""]
    record = F.concat_ws("\r\n", *(F.lit(x) if isinstance(x, str) else x for x in head), body, F.lit(""), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), record.cast("binary").alias("record"))
    return map_texts(rows, ["id"], "record", "member binary", lambda records: [[pack_record(r) for r in records]])


def write_records(records: DataFrame, folder: str, files: int) -> None:
    """Writes the rows of ``warc_records`` as ``files`` WARC files.

    A record's file depends on its id alone, so two replicas of the same pages
    have the same files. They are gzip files, though their names end in .txt.
    """
    ordered = records.repartition(files, "id").sortWithinPartitions("id", "member")
    # The line separator is the zero byte in which each member ends.
    value = F.expr("substring(member, 1, octet_length(member) - 1)").cast("string").alias("value")
    ordered.select(value).write.option("lineSep", "\0").option("compression", "none").text(folder)


def file_count(pages: DataFrame, records_per_file: int = RECORDS_PER_FILE, body_col: str = "html") -> int:
    """How many files hold ``pages`` with about ``records_per_file`` records each, fewer where pages are long."""
    size = pages.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(body_col)).alias("bytes")).first()
    return max(-(-size.rows // records_per_file), -(-(size.bytes or 0) // BYTES_PER_FILE), 1)


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
               records_per_file: int = RECORDS_PER_FILE) -> None:
    """Writes ``pages`` as WARC files with one gzip member per record."""
    write_records(warc_records(pages, id_col, url_col, body_col), folder, file_count(pages, records_per_file, body_col))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` (its number) and ``content`` of each file of a replica."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select(F.regexp_extract("path", "part-([0-9]+)", 1).cast("int").alias("file"), "content")


def _member(data: memoryview, start: int) -> tuple[int, bytes] | None:
    """The end and the unpacked content of the gzip member at ``start``; None if it is damaged."""
    unpack, parts, end = zlib.decompressobj(_GZIP), [], start
    try:
        while not unpack.eof:
            if end >= len(data):
                return None
            parts.append(unpack.decompress(data[end : end + _BLOCK]))
            end = min(end + _BLOCK, len(data))
    except zlib.error:
        return None
    return end - len(unpack.unused_data), b"".join(parts)


def stored_ranges(content: bytes) -> Iterator[tuple[int, int, str | None, bool]]:
    """``start``, ``end``, page id and whether it can be read, for each member of a file and all bytes between them.

    After damage, reading goes on at the next intact member. Members that hold
    no record of a page have no page id.
    """
    data, at, lost = memoryview(content), 0, 0
    while at < len(data):
        member = _member(data, at)
        if member is None:
            at = content.find(_MEMBER, at + 1)
            at = len(data) if at < 0 else at
            continue
        if lost < at:
            yield lost, at, None, False
        header = _HEADER.match(member[1])
        page = header and _RECORD_ID.search(header[0])
        yield at, member[0], page[1].decode(errors="replace") if page else None, True
        at = lost = member[0]
    if lost < len(data):
        yield lost, len(data), None, False


def index_records(spark: SparkSession, folder: str) -> DataFrame:
    """The ranges of all stored bytes of a replica: ``file``, ``record`` (place in the file), ``start``, ``length``,
    ``page_id``, ``readable``, ``hash``, and ``copy``, which numbers ranges of a file with equal bytes."""
    names = [column.split()[0] for column in _INDEX.split(", ")]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.int64()]

    def index(batches):
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, rows, copies = content.as_py(), [], Counter()
                for start, end, page, readable in stored_ranges(data):
                    digest = hashlib.sha256(memoryview(data)[start:end]).hexdigest()
                    rows.append((file, len(rows), start, end - start, page, readable, digest, copies[digest]))
                    copies[digest] += 1
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return map_batches(_files(spark, folder), index, _INDEX)


def leaf_hashes(index: DataFrame) -> DataFrame:
    """``leaf`` and ``hash`` of the leaves that hold the ranges of ``index``: their lengths and hashes, in order."""
    ranges = F.transform(
        F.sort_array(F.collect_list(F.struct("record", "length", "hash"))), lambda r: F.concat_ws(":", r["length"].cast("string"), r["hash"])
    )
    return index.groupBy("leaf").agg(F.sha2(F.concat_ws(",", ranges), 256).alias("hash"))


def merkle_tree(hashes: DataFrame, last: int, fanout: int = FANOUT) -> DataFrame:
    """Nodes ``level``, ``node`` and ``hash`` over leaves ``leaf``, ``hash`` numbered from 0 to at most ``last``;
    level 0 holds the leaves.

    A node's hash covers the numbers and hashes of its children. Leaves may be
    missing; nodes without any are missing too.
    """
    level = stored(hashes.select(F.lit(0).alias("level"), F.col("leaf").alias("node"), "hash"), "merkle")
    tree, depth = level, 0
    while last > 0:
        last, depth = last // fanout, depth + 1
        children = F.sort_array(F.collect_list(F.struct("node", "hash")))
        level = level.groupBy(F.floor(F.col("node") / fanout).alias("parent")).agg(children.alias("c"))
        joined = F.concat_ws(",", F.transform("c", lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])))
        level = stored(level.select(F.lit(depth).alias("level"), F.col("parent").alias("node"), F.sha2(joined, 256).alias("hash")), "merkle")
        tree = tree.union(level)
    return tree


def differing_leaves(first: DataFrame, second: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Numbers ``leaf`` of the leaves in which two trees of the same height differ or that one of them lacks, found
    from the roots down."""
    depth = first.union(second).agg(F.max("level")).first()[0] or 0
    suspects = None
    for level in range(depth, -1, -1):
        nodes = [t.filter(F.col("level") == level).select("node", "hash") for t in (first, second)]
        if suspects is not None:
            parent = F.floor(F.col("node") / fanout)
            nodes = [n.withColumn("parent", parent).join(suspects, "parent", "left_semi").drop("parent") for n in nodes]
        a, b = nodes[0].alias("a"), nodes[1].alias("b")
        differ = a.join(b, F.col("a.node") == F.col("b.node"), "full").filter(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
        suspects = stored(differ.select(F.coalesce("a.node", "b.node").alias("parent")), "suspects")
        if suspects.isEmpty():
            break
    return suspects.withColumnRenamed("parent", "leaf")


def audit_replicas(spark: SparkSession, first: str, second: str, fanout: int = FANOUT) -> DataFrame:
    """What the replicas at ``first`` and ``second`` don't have in common.

    A row has ``page_id`` and ``file``, then ``record``, ``start`` and
    ``length`` of the stored bytes at ``first`` and the same at ``second`` as
    ``second_record``, ``second_start`` and ``second_length``. They are null in
    the replica that lacks the record. Bytes that can't be read have a row
    without a page for each replica, also if both have the same. Records with
    the same bytes in both that follow another record than in the other replica
    have a row with ``moved`` set.
    """
    in_file = F.least(F.floor(F.col("record") / RANGES_PER_LEAF), F.lit(LEAVES_PER_FILE - 1))
    leaf = F.col("file").cast("bigint") * LEAVES_PER_FILE + in_file
    indexes = [stored(index_records(spark, folder).withColumn("leaf", leaf), "warc-index") for folder in (first, second)]
    last = indexes[0].union(indexes[1]).agg(F.max("leaf")).first()[0] or 0
    found = differing_leaves(*(merkle_tree(leaf_hashes(index), last, fanout) for index in indexes), fanout)
    # Neighbouring leaves make a stretch, beyond which both replicas go on alike.
    in_order = Window.partitionBy(F.floor(F.col("leaf") / LEAVES_PER_FILE)).orderBy("leaf")
    found = found.withColumns({"differs": F.lit(True), "stretch": F.col("leaf") - F.row_number().over(in_order)})
    suspects = [index.join(found, "leaf", "left").filter("differs or not readable") for index in indexes]
    same = ["file", "hash", "copy"]
    nth = F.row_number().over(Window.partitionBy("file", "page_id").orderBy("record")).alias("nth")
    place = ["record", "start", "length"]
    alone = [
        own.join(other.filter("readable").select(same), same, "left_anti").select("file", "page_id", nth, *(F.col(c).alias(prefix + c) for c in place))
        for own, other, prefix in ((*suspects, ""), (*suspects[::-1], "second_"))
    ]
    # Rows without a page find no partner.
    both = alone[0].join(alone[1], ["file", "page_id", "nth"], "full")
    both = both.select("page_id", "file", *place, *("second_" + c for c in place), F.lit(False).alias("moved"))

    intact = [s.filter("differs and readable").select(*same, "page_id", "stretch", *place) for s in suspects]
    second = intact[1].select(*same, F.col("stretch").alias("second_stretch"), *(F.col(c).alias("second_" + c) for c in place))
    shared = intact[0].join(second, same)
    before = [
        F.lag(F.struct("hash", "copy")).over(Window.partitionBy("file", prefix + "stretch").orderBy(prefix + "record"))
        for prefix in ("", "second_")
    ]
    moved = shared.withColumns({"moved": ~before[0].eqNullSafe(before[1])}).filter("moved")
    return both.union(moved.select(both.columns))
