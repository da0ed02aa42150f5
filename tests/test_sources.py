"""Delimited-text sources and sinks: positional reads, malformed lines,
inference, padding and windows-1252 repair."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import StructType

from bizframe.sources import io, quoted


def write_text(folder: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.csv"), "w", encoding=encoding, newline="") as f:
        f.write(text)
    return folder


def test_positional_read_reports_malformed_lines(spark, scratch):
    path = write_text(f"{scratch}/in", 'x,y,z\n"1","a, ""b""","2"\n"2","y"\n"3","z","4","extra"\n"4","w","bad"\n'
                                       '"5","line\nbreak",\\N\n')
    rows, bad = io.read_csv_typed(spark, path, StructType.fromDDL("a int, b string, c int"), encoding="UTF-8",
                                  stage_path=f"{scratch}/staged")
    assert sorted(map(tuple, rows.collect())) == [(1, 'a, "b"', 2), (5, "line\nbreak", None)]
    assert bad.count() == 3


def test_many_tasks_read_one_file_with_line_breaks_in_fields(spark, scratch):
    # Fields of line breaks, commas and quotes, some longer than several blocks, are made up for the test.
    want = [(i, ["plain", 'a "b"\n"', "\n\n,\n", "é\r\n;", "", "long \n line" * 300][i % 6]) for i in range(600)]
    quoted = lambda v: '"' + str(v).replace('"', '""') + '"'
    text = '"id","no\nte"\r\n' + "".join(f"{quoted(i)},{quoted(t)}" + "\r\n" * (1 + i % 2) for i, t in want) + '"7"\r\n'
    path = write_text(f"{scratch}/in", text)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "1000")
        assert spark.read.text(path).rdd.getNumPartitions() > 50
        rows, bad = io.read_csv_typed(spark, path, StructType.fromDDL("id int, note string"), encoding="UTF-8",
                                      stage_path=f"{scratch}/staged")
        assert sorted(map(tuple, rows.collect())) == want
        assert [r.line for r in bad.collect()] == ['"7"']
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_windows_1252_text_is_restored(spark, scratch):
    text = 'name\n"Köln – “Süd” €5 œ"\n'
    path = write_text(f"{scratch}/cp", text, encoding="cp1252")
    rows, bad = io.read_csv_typed(spark, path, StructType.fromDDL("name string"), stage_path=f"{scratch}/st")
    assert [r.name for r in rows.collect()] == ["Köln – “Süd” €5 œ"] and bad.count() == 0


def test_write_csv_keeps_padding_and_infers_types_back(spark, scratch):
    df = spark.createDataFrame([(" padded ", 1, 2.5, dt.datetime(2024, 1, 2, 3, 4, 5)), ("NA", 2, None, None),
                                ("", 3, 1.0, dt.datetime(2024, 1, 3))],
                               "s string, i long, d double, t timestamp_ntz")
    path = io.write_csv(df, f"{scratch}/out")
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '" padded "' in text or " padded ," in text
    assert "2024-01-02 03:04:05" in text
    back = io.read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "bigint", "double", "timestamp_ntz"]
    got = sorted((tuple(r) for r in back.collect()), key=lambda t: t[1])
    assert got == [(" padded ", 1, 2.5, dt.datetime(2024, 1, 2, 3, 4, 5)), (None, 2, None, None),
                   (None, 3, 1.0, dt.datetime(2024, 1, 3))]


def test_lines_of_a_large_block_are_dealt_in_runs(spark, scratch, monkeypatch):
    """Records that cross the runs of one block are put together, and the header is left out once."""
    monkeypatch.setattr(quoted, "RUN_BITS", 3)
    want = [f'"{i}","{"a\nb" * (i % 12)}"' for i in range(300)]
    path = write_text(f"{scratch}/in", "\n".join(['"id","note"', *want]) + "\n")
    got = quoted.quoted_records(spark, path)
    assert sorted(r.record for r in got.collect()) == sorted(want)
    stored = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in got.inputFiles()})
    assert stored.groupBy("file", "run").count().agg({"count": "max"}).first()[0] <= 8
