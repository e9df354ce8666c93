"""Figures that deliveries update: quantile summaries, statistics stored in parts and monthly trends."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from revrec.plans import feed_jobs
from revrec.sources.stats_table import QuantileTable, StatsTable
from revrec.streaming import rating_trends, stage_feed

LINES = "file_name string, line_no long, line string, landed_at timestamp"


def landed_line(file, number, product, rating="", votes="", day="2015-09-01", landed="2015-09-02"):
    """A line of a landed file, made up for the test."""
    fields = ["US", "1", f"R{number}", product, "2", "t", "E", str(rating), "0", str(votes), "N", "Y", "h", "b", str(day)]
    return file, number, "\t".join(fields), datetime.fromisoformat(str(landed)).replace(tzinfo=timezone.utc)


def assert_quantile(answer, values, rank):
    if not values:
        assert answer is None
        return
    values = np.array(values)
    assert answer in values
    assert (values < answer).sum() <= (rank + 0.01) * len(values) and (values <= answer).sum() >= (rank - 0.01) * len(values)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_quantiles_of_a_common_product_in_any_order(spark, scratch_dir, order):
    votes = np.random.default_rng(1).zipf(1.3, 60_000).clip(max=10**6).reshape(4, -1)
    table = QuantileTable(spark, f"{scratch_dir}/quantiles", parts=4)
    table.create(spark.createDataFrame([("P", None, int(v)) for v in votes[3]], "product_id string, star_rating int, total_votes int"))
    for file in order:
        table.merge(spark.createDataFrame([landed_line(f"f{file}", i, "P", "", v) for i, v in enumerate(votes[file])], LINES))
    row = table.current().first()
    assert row["review_count"] == votes.size and row["rating_p50"] is None
    for rank in (50, 90, 99):
        assert_quantile(row[f"votes_p{rank}"], votes.ravel().tolist(), rank / 100)
    assert table.figures().select(F.length("votes")).first()[0] < 50_000


def test_a_delivery_rewrites_only_its_products(spark, scratch_dir):
    table = StatsTable(spark, f"{scratch_dir}/stats", parts=16)
    table.create(spark.createDataFrame([(f"P{i}", 4) for i in range(200)], "product_id string, star_rating int"))
    before = table.table.folders()
    table.merge(spark.createDataFrame([landed_line("a", 1, "P1", 2), landed_line("a", 2, "new", "")], LINES))
    table.merge(spark.createDataFrame([landed_line("b", 1, "P1", 3)], LINES))
    changed = [part for part, folder in table.table.folders().items() if before.get(part) != folder]
    found = {row["product_id"]: tuple(row)[1:] for row in table.current().collect()}
    assert len(changed) <= 2 and len(found) == 201
    assert (found["P1"], found["P2"], found["new"]) == ((3.0, 3, 1), (4.0, 1, 0), (None, 1, 0))


def test_tables_without_products(spark, scratch_dir):
    empty = spark.createDataFrame([(None, 4, 1)], "product_id string, star_rating int, total_votes int")
    for name, kind in (("stats", StatsTable), ("quantiles", QuantileTable)):
        table = kind(spark, f"{scratch_dir}/{name}")
        table.create(empty)
        assert table.current().count() == 0


def test_many_files_are_merged_in_order_in_few_steps(spark):
    lines = spark.createDataFrame([landed_line(f"f{i}", n, "P", landed=date(2015, 9, 1) + timedelta(days=30 - i))
                                   for i in range(20) for n in range(2)], LINES)
    steps = [sorted({int(row["file_name"][1:]) for row in step.collect()}, reverse=True) for step in feed_jobs.landings(lines)]
    assert len(steps) == 8 and [file for step in steps for file in step] == list(range(19, -1, -1))
    assert len(feed_jobs.landings(lines.where("file_name < 'f12'"))) == 4
    assert feed_jobs.landings(lines.limit(0)) == []


def test_trends_over_restarts_let_go_of_old_months(spark, scratch_dir):
    """Files landed over two years, read one at a time with a restart between, with late and future dates."""
    source, out = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "out")
    os.makedirs(source)
    made, want = [], defaultdict(list)
    for month in range(0, 24, 3):
        landed = date(2014 + month // 12, month % 12 + 1, 5)
        for number, (age, rating) in enumerate([(0, 5), (180, 1), (181, 2), (400, 3), (-900, 4), (20, None)]):
            day = landed - timedelta(days=age)
            made.append(landed_line(f"f{month:02d}", number, "P", "" if rating is None else rating, day=day, landed=landed))
            want["P", day.replace(day=1), age > 180].append(rating)
        spark.createDataFrame(made, LINES).coalesce(1).write.parquet(os.path.join(scratch_dir, f"staged-{month}"))
        made = []
        for name in os.listdir(os.path.join(scratch_dir, f"staged-{month}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(scratch_dir, f"staged-{month}", name), os.path.join(source, f"{month:02d}-{name}"))
        if month in (9, 21):
            result = rating_trends.run_rating_trends(stage_feed.line_stream(spark, source, max_files_per_trigger=1), out)
    mean = lambda ratings: sum(ratings) / len(ratings) if ratings else None
    found = {tuple(row)[:3]: tuple(row)[3:] for row in result.collect()}
    assert found == {key: (len(ratings), pytest.approx(mean([r for r in ratings if r is not None])))
                     for key, ratings in want.items()}
    held = spark.read.format("statestore").load(f"{out}/trends-checkpoint").select("key.reached").collect()
    assert held and min(row["reached"] for row in held) >= datetime(2015, 1, 1)
