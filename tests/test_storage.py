"""Sinks, readers and stored runs: round trips and rerun laws."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from pricetide import jobs, storage
from pricetide.operators import cleaning, indices, summaries
from pricetide.plans import daily_load, sales_weighted
from pricetide.plans.layers import CLEAN_SCHEMA, read_summary
from pricetide.schemas import PRICE_QUOTES
from pricetide.sinks import files as sinks
from pricetide.sources import read_price_quotes
from tests.quotes import quotes


def _days(path):
    return sorted(p for p in os.listdir(path) if p.startswith("dt="))


def test_daily_partitions_replace_only_written_days(spark, sf0001, tmp_path):
    clean = jobs.clean_quotes(spark, sf0001)
    a = clean.filter(F.col("date") < dt.date(2024, 3, 20))
    b = clean.filter(F.col("date") >= dt.date(2024, 3, 20))
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    sinks.write_daily_partitions(a, one)
    sinks.write_daily_partitions(b, one)
    sinks.write_daily_partitions(b, one)
    sinks.write_daily_partitions(clean, two)
    back1 = sinks.read_daily_partitions(spark, one, CLEAN_SCHEMA)
    back2 = sinks.read_daily_partitions(spark, two, CLEAN_SCHEMA)
    assert back1.count() == back2.count() == clean.count()
    assert back1.exceptAll(back2).count() == 0
    assert back1.drop("dt").exceptAll(clean).count() == 0
    sinks.write_daily_partitions(clean.limit(0), one)
    assert _days(one) == _days(two)
    empty = str(tmp_path / "empty")
    sinks.write_daily_partitions(clean.limit(0), empty)
    assert not os.path.exists(empty) or _days(empty) == []


def test_stored_quote_layers_are_compressed(spark, sf0001, tmp_path):
    sinks.write_daily_partitions(jobs.clean_quotes(spark, sf0001), str(tmp_path / "clean"))
    files = [f.name for f in (tmp_path / "clean").glob("dt=*/part-*")]
    assert files and all(name.endswith(".csv.gz") for name in files)


def test_json_feeds_keep_nulls_and_text(spark, sf0001, tmp_path):
    si = jobs.sku_index(spark, sf0001)
    path = str(tmp_path / "sku")
    sinks.write_json_records(si, path)
    lines = [json.loads(x) for f in os.listdir(path) if f.endswith(".json") for x in open(os.path.join(path, f), encoding="utf-8")]
    assert lines and all(set(x) == set(si.columns) for x in lines)
    back = spark.read.schema(si.schema).json(path)
    assert back.exceptAll(si).count() == 0 and si.exceptAll(back).count() == 0
    oi = jobs.overall_index(spark, sf0001)
    arr = str(tmp_path / "overall")
    sinks.write_json_array(oi, arr)
    text = "".join(open(os.path.join(arr, f), encoding="utf-8").read() for f in os.listdir(arr) if f.startswith("part-"))
    records = json.loads(text)
    assert [r["date"] for r in records] == sorted(r["date"] for r in records)
    assert records[0]["prev"] is None and "prev" in records[0]
    cat = jobs.category_daily(spark, sf0001)
    catp = str(tmp_path / "cat")
    sinks.write_json_records(cat, catp)
    raw_text = "".join(open(os.path.join(catp, f), encoding="utf-8").read() for f in os.listdir(catp) if f.endswith(".json"))
    assert "\\u" not in raw_text


def test_partial_runs_equal_full_run(spark, sf0001, tmp_path):
    raw = read_price_quotes(spark, sf0001)
    base = jobs.BASE_DATE
    expected = sorted(jobs.daily_report(spark, sf0001).collect())
    full = sales_weighted.run_sales_weighted(spark, raw, str(tmp_path / "full"), base)
    assert sorted(full.report.collect()) == expected
    parts_root = str(tmp_path / "parts")
    sales_weighted.run_sales_weighted(spark, raw, parts_root, base, end="2024-04-10")
    parts = sales_weighted.run_sales_weighted(spark, raw, parts_root, base, start="2024-04-11")
    assert sorted(parts.report.collect()) == expected
    again = sales_weighted.rerun_selected_days(spark, raw, parts_root, "2024-04-01", "2024-04-05", base)
    assert sorted(again.report.collect()) == expected
    empty = sales_weighted.rerun_selected_days(spark, raw, parts_root, "2024-04-05", "2024-04-01", base)
    assert sorted(empty.report.collect()) == expected
    assert full.counts["raw"] == raw.count()
    assert full.counts["clean"] == jobs.clean_quotes(spark, sf0001).count()
    assert full.counts["removed"] == full.counts["raw"] - full.counts["clean"]


def test_run_without_base_day_fails(spark, sf0001, tmp_path):
    raw = read_price_quotes(spark, sf0001)
    with pytest.raises(sales_weighted.MissingBaseDateError):
        sales_weighted.run_sales_weighted(spark, raw, str(tmp_path / "r"), "2024-03-01", start="2024-04-01")


def test_resume_equals_uninterrupted_load(spark, sf0001, tmp_path):
    raw = read_price_quotes(spark, sf0001)
    root = str(tmp_path / "load")
    days = daily_load.pending_days(spark, raw, root)
    daily_load.load_days(spark, raw, root, jobs.BASE_DATE, days=days[:10], publish=False)
    assert len(daily_load.pending_days(spark, raw, root)) == len(days) - 10
    done = daily_load.load_days(spark, raw, root, jobs.BASE_DATE)
    assert done == days[10:]
    assert daily_load.load_days(spark, raw, root, jobs.BASE_DATE) == []
    sku = read_summary(spark, root, "sku_daily")
    expected = jobs.sku_daily(spark, sf0001)
    assert sku.exceptAll(expected).count() == 0 and expected.exceptAll(sku).count() == 0
    counts = daily_load.stored_day_counts(spark, root)
    assert counts.agg(F.sum("clean_rows")).first()[0] == jobs.clean_quotes(spark, sf0001).count()


def test_index_chain_from_stored_history_matches_direct(spark, sf0001):
    sku, cat, _ = summaries.summarize(cleaning.clean_quotes(read_price_quotes(spark, sf0001)))
    fused = indices.compute_indices(sku, jobs.BASE_DATE)["overall"]
    joined = indices.overall_index(indices.category_index(indices.sku_index(sku, jobs.BASE_DATE)), cat)
    assert fused.exceptAll(joined).count() == 0 and joined.exceptAll(fused).count() == 0


def test_the_published_sku_feed_is_compressed(spark, tmp_path):
    sales_weighted.run_sales_weighted(spark, quotes(spark, [{}]), str(tmp_path), "2024-03-01")
    files = [f.name for f in (tmp_path / "feeds" / "sku_index").glob("part-*")]
    assert files and all(name.endswith(".json.gz") for name in files)
    assert spark.read.json(str(tmp_path / "feeds" / "sku_index")).first().date == "2024-03-01"


def test_stored_rows_are_read_back_from_parquet(spark):
    rows = quotes(spark, [{}, {"price": None}])
    kept = storage.stored(rows, "quotes")
    assert kept.schema == rows.schema and kept.exceptAll(rows).isEmpty() and kept.count() == 2
    assert all(name.endswith(".parquet") for name in kept.inputFiles())


def test_shuffle_files_go_with_the_write_that_made_them(spark, tmp_path):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for k in range(blocks.getAllFiles().size()) if (name := blocks.getAllFiles().apply(k).getName()).startswith("shuffle_")}

    before = shuffled()
    with storage.shuffles_released(spark):
        spark.range(1000).repartition(4, "id").write.parquet(str(tmp_path / "rows"))
    deadline = time.monotonic() + 20  # Spark deletes them in the background
    while (left := shuffled() - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def _kept_shuffle_bytes(spark, job):
    """Bytes of shuffle files that ``job`` leaves behind."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = blocks.getAllFiles()
        found = [files.apply(k) for k in range(files.size())]
        return {f.getName(): f.length() for f in found if f.getName().startswith("shuffle_")}

    before = shuffled()
    job()
    time.sleep(2)  # Spark deletes them in the background
    return sum(size for name, size in shuffled().items() if name not in before)
