import pytest

from trigon.sources.lines import UnparseableLine, load_edges_strict

SCHEMA = "file_name string, line_no bigint, value string"


def test_strict_load_takes_all_lines_or_none(spark, tmp_path):
    clean = [("b", 1, "1 2"), ("b", 2, "-3\t+4 tail"), ("c", 1, "5 5")]
    table = load_edges_strict(spark.createDataFrame(clean, SCHEMA), str(tmp_path / "clean"))
    assert sorted((r.src, r.dst) for r in table.collect()) == [(-3, 4), (1, 2), (5, 5)]
    dirty = spark.createDataFrame([*clean, ("b", 3, "# note"), ("a", 9, " 1 2"), ("a", 10, "")], SCHEMA)
    with pytest.raises(UnparseableLine) as error:
        load_edges_strict(dirty, str(tmp_path / "dirty"))
    assert (error.value.file_name, error.value.line_no, error.value.value) == ("a", 9, " 1 2")
    assert not (tmp_path / "dirty").exists()
