"""Episodes, blocking, feature drift, thresholds, log files and named tables on small cases worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from nxguard.operators.drift import feature_drift
from nxguard.operators.episodes import attack_episodes, domain_minutes, suppression_replay, victim_list_review
from nxguard.operators.evaluate import threshold_curve
from nxguard.plans.models import retrain_forest_on_logs, saved_forest
from nxguard.sources.catalog import publish, row_counts
from nxguard.sources.logs import read_log_files


@pytest.fixture()
def flood(spark):
    """Made-up queries: 100 a minute for one victim in minutes 5, 6 and 8, 50 of them for one name; one a minute for another domain."""
    hot = [(m, "hot", f"n{max(i, 50)}.hot.cn", f"10.0.0.{i % 4}") for m in (5, 6, 8) for i in range(100)]
    calm = [(m, "calm", "www.calm.cn", "10.0.0.9") for m in range(4, 11)] + [(7, "hot", "www.hot.cn", "10.0.0.9"), (9, "hot", "www.hot.cn", "10.0.0.9")]
    return spark.createDataFrame(hot + calm, "minute long, sld string, name string, src_ip string")


def test_a_minute_without_flags_ends_an_episode(flood):
    got = sorted(tuple(r) for r in attack_episodes(flood).collect())
    assert got == [("hot", 5, 6, 200, 200, 50, 4, 5), ("hot", 8, 8, 100, 100, 50, 4, 8)]


def test_a_flagged_domain_is_blocked_in_the_next_minute_only(spark, flood):
    victims = spark.createDataFrame([("hot",)], "victim string")
    got = {r.minute: (r.queries, r.attacks, r.stopped, r.lost) for r in suppression_replay(domain_minutes(flood), victims).collect()}
    assert got == {
        4: (1, 0, 0, 0), 5: (101, 100, 0, 0), 6: (101, 100, 100, 0), 7: (2, 1, 1, 0), 8: (101, 100, 0, 0), 9: (2, 1, 1, 0), 10: (1, 0, 0, 0),
    }
    unlisted = suppression_replay(domain_minutes(flood), victims.where("false"))
    assert {r.minute: r.lost for r in unlisted.where("lost > 0").collect()} == {6: 100, 7: 1, 9: 1}


def test_every_victim_appears_once(spark, flood):
    listed = spark.createDataFrame([(" Calm", 2), ("calm", 1), ("gone", 3), (" ", 4)], "sld string, at long")
    listed = listed.select("sld", F.timestamp_seconds("at").alias("listed_at"))
    rows = victim_list_review(domain_minutes(flood), listed).select("sld", "status", F.unix_seconds("listed_at"), "first_flagged", "flagged", "queries")
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("calm", "quiet", 1, None, 0, 7), ("gone", "quiet", 3, None, 0, 0), ("hot", "new", None, 5, 300, 302),
    ]


def test_drift_is_the_largest_distance_of_the_cumulative_shares(spark):
    def table(*values):
        return spark.createDataFrame([(float(v), 7.0) for v in values], "a double, b double")

    got = {r.feature: tuple(r)[1:] for r in feature_drift(table(1, 2), table(2, 3), ["a", "b"], ("lab", "log")).collect()}
    assert got == {"a": (1.5, 2.5, 0.5), "b": (7.0, 7.0, 0.0)}
    (apart,) = feature_drift(table(*range(1000)), table(*range(1000, 3000)), ["a"], ("lab", "log")).collect()
    assert apart.distance == 1.0
    (empty,) = feature_drift(table(1), table().where("false"), ["a"], ("lab", "log")).collect()
    assert tuple(empty) == ("a", 1.0, None, None)


def test_threshold_curve_counts_scores_above_each_threshold(spark):
    rows = [(1.0, 1.0), (1.0, 0.5), (0.0, 0.05), (0.0, 0.0), (0.0, 0.951)]
    scored = spark.createDataFrame(rows, "label double, p double")
    curve = {r.percent: r for r in threshold_curve(scored).collect()}
    assert sorted(curve) == list(range(0, 101, 5))
    for percent, r in curve.items():
        above = [label for label, p in rows if p > percent / 100]
        assert (r.tp, r.fp) == (above.count(1.0), above.count(0.0))
        assert (r.tp + r.fn, r.fp + r.tn) == (2, 3)
    assert [r.tp for r in threshold_curve(scored.where("false")).collect()] == [0] * 21


def test_lines_of_a_file_read_in_many_splits_are_numbered_in_order(spark, tmp_dir):
    ends = ["\n", "\r\n", "\r", "\n\n"]
    files = {"r1/query.log.1": 4000, "r1/deep/a+b c%20.log": 37, "r2/empty.log": 0}
    expected = set()
    for name, size in files.items():
        text = "".join(f"line {i}{ends[i % 4]}" for i in range(size))
        os.makedirs(os.path.dirname(f"{tmp_dir}/{name}"), exist_ok=True)
        with open(f"{tmp_dir}/{name}", "w", newline="") as f:
            f.write(text)
        expected |= {(name, i, line) for i, line in enumerate(text.splitlines(), 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_log_files(spark, tmp_dir)
        rows = [tuple(r) for r in lines.collect()]
        assert spark.read.option("recursiveFileLookup", "true").text(tmp_dir).rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(expected) and set(rows) == expected


def test_a_failed_run_leaves_the_published_table_readable(spark, tmp_dir):
    rows = spark.range(5)
    publish(rows, "case_tables", "numbers")
    publish(rows.where("id < 3"), "case_tables", "numbers")
    with pytest.raises(Exception, match="made to fail"):
        publish(rows.select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "case_tables", "numbers")
    assert [tuple(r) for r in row_counts(spark, "case_tables", ["numbers"]).collect()] == [("numbers", 3)]
    assert publish(rows.select("id", F.lit("x").alias("more")), "case_tables", "numbers").columns == ["id", "more"]
    assert spark.table("case_tables.numbers").count() == 5


def test_the_earlier_forest_stays_beside_the_retrained_one(spark, sf_small):
    before = saved_forest(spark, sf_small).stages[-1].toDebugString
    judged = {r.model: r for r in retrain_forest_on_logs(spark, sf_small).collect()}
    assert judged["logs"].tp + judged["logs"].fn == judged["lab"].tp + judged["lab"].fn
    assert saved_forest(spark, sf_small).stages[-1].toDebugString == before
