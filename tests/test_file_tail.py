"""Tailing growing log files: half lines wait for their newline, restarts resume, and the
lines parse like the line table."""

from atalaya import session
from atalaya.operators import feeds
from atalaya.sources import file_tail


def _run(spark, path, checkpoint, sink):
    query = (file_tail.stream_lines(spark, path).writeStream.format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint).start())
    query.processAllAvailable()
    query.stop()
    return spark.read.parquet(sink)


def test_half_line_is_emitted_after_its_newline_and_restart_resumes(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    log = logs / "a.csv"
    # Made-up log lines for this test, written with CRLF endings.
    log.write_bytes((feeds.LOG_HEADER + "\r\n" + "1,5,h,ip,ONLINE,10,2026-09-10 21:00:00\r\n" + "2,5,h,i").encode())
    out = session.new_work_dir(spark, "tail-test")
    first = _run(spark, str(logs), f"{out}/ckpt", f"{out}/lines")
    assert sorted(r.byte_offset for r in first.collect()) == [0, 63]
    with open(log, "ab") as fh:
        fh.write("p,ONLINE,11,2026-09-10 21:00:01\r\n".encode())
    second = _run(spark, str(logs), f"{out}/ckpt", f"{out}/lines")
    rows = {r.byte_offset: r.linea for r in second.collect()}
    assert sorted(rows) == [0, 63, 103]
    assert rows[103] == "2,5,h,ip,ONLINE,11,2026-09-10 21:00:01\r"
    parsed = feeds.parse_log_lines(second).collect()
    assert len(parsed) == 2 and not any(r.corrupt for r in parsed)


def test_batch_read_matches_byte_offsets(spark, tmp_path):
    log = tmp_path / "b.csv"
    text = "x,é\nyy\nzzz"
    log.write_bytes(text.encode())
    rows = sorted((r.byte_offset, r.linea) for r in file_tail.read_lines(spark, str(tmp_path)).collect())
    assert rows == [(0, "x,é"), (5, "yy")]


def test_pieces_of_a_file_hold_every_line_once(tmp_path):
    log = tmp_path / "c.csv"
    log.write_bytes("a\n\nlonger line\né\r\nz\n".encode())
    whole = list(file_tail._read_range(file_tail.FileRange(str(log), 0, log.stat().st_size)))
    assert [line for _, _, line in whole] == ["a", "", "longer line", "é\r", "z"]
    for size in range(1, 22):
        for start in (0, 3):
            pieces = file_tail._ranges(str(log), start, log.stat().st_size, size)
            assert [row for piece in pieces for row in file_tail._read_range(piece)] == whole[2 if start else 0:]


def test_a_renamed_file_goes_on_and_its_successor_starts_anew(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    out = session.new_work_dir(spark, "rotation-test")

    def lines():
        return sorted(r.linea for r in _run(spark, str(logs), f"{out}/ckpt", f"{out}/lines").collect())

    # Made-up lines; both files start alike.
    (logs / "a.csv").write_bytes(b"header\na1\n")
    (logs / "b.csv").write_bytes(b"header\n")
    assert lines() == ["a1", "header", "header"]
    with open(logs / "a.csv", "ab") as fh:
        fh.write(b"a2\n")
    (logs / "a.csv").rename(logs / "a.csv.1")
    (logs / "a.csv").write_bytes(b"header\na3\na4 is longer than the file before\n")
    with open(logs / "b.csv", "ab") as fh:
        fh.write(b"b1\n")
    want = ["a1", "a2", "a3", "a4 is longer than the file before", "b1", "header", "header", "header"]
    assert lines() == want
    (logs / "a.csv.1").rename(logs / "a.csv.2")
    (logs / "a.csv").rename(logs / "a.csv.1")
    assert lines() == want


def test_a_planned_batch_finds_files_renamed_before_it_was_read(tmp_path):
    (tmp_path / "a.csv").write_bytes(b"one\ntwo\n")
    stream = file_tail._Stream({"path": str(tmp_path)})
    planned = stream.latestOffset()
    (tmp_path / "a.csv").rename(tmp_path / "a.csv.1")
    (tmp_path / "a.csv").write_bytes(b"three\n")
    assert [r[2] for part in stream.partitions({}, planned) for r in stream.read(part)] == ["one", "two"]
    assert [r[2] for part in stream.partitions(planned, stream.latestOffset()) for r in stream.read(part)] == ["three"]
