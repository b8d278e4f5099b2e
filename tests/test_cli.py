"""The command line roles, run in-process against the test session."""

from __future__ import annotations

from collections import Counter

from shoplens.__main__ import main


def test_job_role(spark, small_dir, capsys):
    assert main(["job", "category_tree_report", small_dir]) == 0
    assert "distinct_records" in capsys.readouterr().out


def test_producer_then_consumer(spark, tmp_path):
    lines = tmp_path / "lines.txt"
    lines.write_text("a,b\n\nc\n")
    topic, log, ck = (str(tmp_path / n) for n in ("topic", "log", "ck"))
    assert main(["producer", str(lines), "--topic-dir", topic]) == 0
    assert main(["consumer", "--topic-dir", topic, "--log", log, "--checkpoint", ck]) == 0
    assert main(["consumer", "--topic-dir", topic, "--log", log, "--checkpoint", ck]) == 0
    got = Counter((r.topic, r.key, r.value) for r in spark.read.parquet(log).collect())
    assert got == Counter([("events", None, "a,b"), ("events", None, ""), ("events", None, "c")])


def test_ingest_role(spark, small_dir, tmp_path):
    table, bad, ck = (str(tmp_path / n) for n in ("events", "bad", "ck"))
    feed = spark.read.parquet(f"{small_dir}/event_feed.parquet")
    topic = str(tmp_path / "topic")
    feed.write.parquet(topic)
    assert main(["ingest", "--topic-dir", topic, "--table", table, "--quarantine", bad,
                 "--checkpoint", ck]) == 0
    landed = spark.read.parquet(table).count() + spark.read.parquet(bad).count()
    assert landed == feed.count()
