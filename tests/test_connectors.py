"""JSON document streams produce the same rows as the document tables."""

from atalaya import session
from atalaya.sources.connectors import stream_json_documents
from conftest import data_dir


def test_json_forum_stream_round_trip(spark, tmp_path):
    forum = spark.read.parquet(f"{data_dir('sf0.001')}/eventos_foro.parquet")
    forum.write.json(str(tmp_path / "docs"))
    out = session.new_work_dir(spark, "json-stream")
    query = (stream_json_documents(spark, str(tmp_path / "docs")).writeStream.format("parquet")
             .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/ckpt").start())
    query.processAllAvailable()
    query.stop()
    assert spark.read.parquet(f"{out}/rows").exceptAll(forum).count() == 0
    assert forum.exceptAll(spark.read.parquet(f"{out}/rows")).count() == 0
