from pyspark.sql import functions as F

from trigon.plans.lines import lines_exact_triangle_count
from trigon.sources.lines import file_quality, parse_edge_lines, read_line_files, write_batches

SCHEMA = "file_name string, line_no bigint, value string"


def test_a_folder_of_files_keeps_its_lines_in_order(spark, tmp_path):
    folder = tmp_path / "edge files"
    texts = {"a/1.txt": ["1 2", "", "# note", "3 4"], "a/2.txt": ["5 6"], "b+c.txt": [f"{i} {i + 1}" for i in range(5000)]}
    for name, lines in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\n".join(lines) + "\n")
    found = read_line_files(spark, str(folder))
    expected = [(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)]
    assert sorted((r.file_name, r.line_no, r.value) for r in found.collect()) == sorted(expected)
    edges = parse_edge_lines(found).orderBy("seq").collect()
    assert [(r.src, r.dst) for r in edges[:4]] == [(1, 2), (3, 4), (5, 6), (0, 1)]


def test_written_batches_hold_the_lines_in_order(spark, tmp_path):
    lines = [(f"f{i // 40}", i % 40, f"{i} é {i * i}") for i in range(100)]
    manifest = write_batches(spark.createDataFrame(lines, SCHEMA).repartition(5), str(tmp_path / "out"), 30)
    assert {r.batch_id: r.n_lines for r in manifest.collect()} == {0: 30, 1: 30, 2: 30, 3: 10}
    for batch in range(4):
        text = "".join(f.read_text() for f in sorted((tmp_path / "out" / f"batch_id={batch}").glob("part-*")))
        assert text.splitlines() == [value for _, _, value in lines[batch * 30 : batch * 30 + 30]]


def test_the_exact_count_parses_the_lines_once(spark, tmp_path):
    rows = [("a", 1, "1 2"), ("a", 2, "2 3"), ("a", 3, "# note"), ("b", 1, "3 1"), ("b", 2, "1 3"), ("b", 3, "4 4")]
    spark.createDataFrame(rows, "file_name string, line_no bigint, value string").write.parquet(f"{tmp_path}/edge_lines.parquet")
    found = lines_exact_triangle_count(spark, str(tmp_path))
    assert not found.inputFiles()  # what is left to do starts from the parsed lines
    assert tuple(found.first()) == (5, 3, 4, 1)


def test_pairs_are_dealt_out_in_small_parts_before_they_are_grouped(spark):
    rows = [(f"f{i % 2}", i, f"{i % 30} {i % 7}") for i in range(200)] + [("f0", 200, "no edge")]
    lines = spark.createDataFrame(rows, SCHEMA).withColumn("file_time", F.lit("2026-03-02").cast("timestamp"))
    found = file_quality(lines, task_lines=50)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(file_name" in plan and ", 5), REPARTITION_BY_NUM" in plan
    expected = {}
    for name, _, value in rows[:-1]:
        a, b = sorted(map(int, value.split()))
        expected.setdefault(name, []).append((a, b))
    for r in found.collect():
        pairs = [p for p in expected[r.file_name] if p[0] != p[1]]
        loops = len(expected[r.file_name]) - len(pairs)
        assert (r.valid_lines, r.self_loops, r.repeated_edges) == (100, loops, len(pairs) - len(set(pairs)))
        assert r.invalid_lines == (r.file_name == "f0")
