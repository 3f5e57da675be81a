from pathlib import Path

import pytest
from pyspark.sql import functions as F

from trigon.llm.warc_fixity import audit_replicas, index_records, pack_record, stored_ranges, write_warc

SCHEMA = "page_id bigint, url string, html string"


def test_only_changed_records_are_reported(spark, tmp_path):
    bodies = [None, "", "WARC/1.0\r\n\r\n", "é\r\n\r\n", "x" * 200_000] + [f"<p>{i}</p>" for i in range(300)]
    pages = spark.createDataFrame([(i, None if i == 7 else f"http://a/{i}\n", b) for i, b in enumerate(bodies)], SCHEMA)
    pages = pages.union(pages.filter("page_id = 9")).union(spark.createDataFrame([(None, None, None)], SCHEMA))
    # Corrupted on purpose: one character of three pages is overwritten.
    changed = pages.withColumn("html", F.when(F.col("page_id").isin(4, 100, 101), F.overlay("html", F.lit("#"), F.lit(2))).otherwise(F.col("html")))
    folders = [str(tmp_path / name) for name in ("first", "same", "changed")]
    for rows, folder in zip((pages, pages.repartition(3), changed), folders):
        write_warc(rows, folder, records_per_file=40)
    assert index_records(spark, folders[0]).count() == len(bodies) + 2
    assert audit_replicas(spark, folders[0], folders[1]).count() == 0
    found = audit_replicas(spark, folders[0], folders[2], fanout=4).collect()
    assert sorted(r.page_id for r in found) == ["100", "101", "4"]


def test_empty_replicas_agree(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    for name in "ab":
        write_warc(none, str(tmp_path / name))
    assert audit_replicas(spark, str(tmp_path / "a"), str(tmp_path / "b")).count() == 0


@pytest.fixture(scope="module")
def replica(spark, tmp_path_factory):
    """The stored files of 90 pages by name."""
    folder = tmp_path_factory.mktemp("warc") / "replica"
    write_warc(spark.range(90).selectExpr("id page_id", "'u' url", "repeat(sha(string(id)), 9) html"), str(folder), records_per_file=30)
    return {f.name: f.read_bytes() for f in sorted(folder.glob("part-*"))}


def copy_of(files: dict[str, bytes], folder: Path) -> str:
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def damaged(content: bytes, at: int) -> bytes:
    """``content`` with one byte changed on purpose."""
    return content[:at] + bytes([content[at] ^ 0x55]) + content[at + 1 :]


def test_damage_to_stored_bytes_costs_only_the_record_it_touches(spark, replica, tmp_path):
    name, content = next(iter(replica.items()))
    ranges = list(stored_ranges(content))
    # A member's first byte, its compressed data, its checksum and its length.
    hits = {ranges[i][2]: at for i, at in ((0, ranges[0][0]), (4, ranges[4][0] + 60), (8, ranges[8][1] - 8), (12, ranges[12][1] - 1))}
    for at in hits.values():
        content = damaged(content, at)
    folders = copy_of(replica, tmp_path / "whole"), copy_of(replica | {name: content}, tmp_path / "damaged")
    found = audit_replicas(spark, *folders).filter("page_id is not null").collect()
    assert sorted(r.page_id for r in found) == sorted(hits)


def test_moved_records_are_reported(spark, replica, tmp_path):
    name, content = next(iter(replica.items()))
    ranges = list(stored_ranges(content))
    pages = [page for _, _, page, _ in ranges]

    def in_order(order):
        return replica | {name: b"".join(content[ranges[i][0] : ranges[i][1]] for i in order)}

    count = len(ranges)
    swapped, turned = [0, 2, 1, *range(3, count)], list(range(count))[::-1]
    whole = copy_of(replica, tmp_path / "whole")
    # A record is reported if it comes after another one than before.
    for label, order, expected in (("swapped", swapped, pages[1:4]), ("turned", turned, pages)):
        rows = audit_replicas(spark, whole, copy_of(in_order(order), tmp_path / label)).collect()
        assert sorted(r.page_id for r in rows) == sorted(expected)
        assert all(r.moved and ranges[order[r.second_record]] == ranges[r.record] for r in rows)


def test_long_records_are_read_back():
    packed = pack_record(b"x" * (1 << 24)) + pack_record(b"y")
    assert packed[-1] == 0
    assert [(a, b) for a, b, _, readable in stored_ranges(packed) if readable][-1][1] == len(packed)
    assert all(readable for *_, readable in stored_ranges(packed))


def test_damage_and_gaps_are_found_on_either_side(spark, replica, tmp_path):
    (one, content), (two, other), (three, extra) = replica.items()
    ranges, others = list(stored_ranges(content)), list(stored_ranges(other))
    # Damaged on purpose: the first replica has a broken first member, and lacks a record and a whole file.
    first = {one: damaged(content, 0), two: other[: others[5][0]] + other[others[5][1] :]}
    folders = copy_of(first, tmp_path / "first"), copy_of(replica, tmp_path / "second")
    lost = sorted([ranges[0][2], others[5][2], *(page for _, _, page, _ in stored_ranges(extra))])
    for a, b, here, there in ((*folders, "start", "second_start"), (*folders[::-1], "second_start", "start")):
        rows = audit_replicas(spark, a, b).collect()
        assert sorted(r.page_id for r in rows if r.page_id) == lost
        assert all(r[here] is None and r[there] is not None for r in rows if r.page_id)
        assert [(r[here], r[there]) for r in rows if r.page_id is None] == [(0, None)]
    # The same unreadable bytes in both replicas are damage too, with a row for each.
    same = audit_replicas(spark, folders[0], folders[0]).collect()
    assert sorted((r.page_id, r.start is None, r.second_start is None) for r in same) == [(None, False, True), (None, True, False)]
