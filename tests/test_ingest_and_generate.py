"""Incremental ingest, CSV round trip, name list and the training-set generator."""

import os

from pyspark.sql import functions as F

from nxguard.operators.incremental import ingest_new_log_files
from nxguard.operators.ingest import LINE_KEY, QUERY_COLUMNS, parsed_queries
from nxguard.operators.synth import generate_training_set
from nxguard.sources.labelled import read_labelled_csv, write_labelled_csv
from nxguard.sources.logs import read_log_files
from nxguard.sources.store import TableStore


def test_incremental_runs_equal_full_ingest(spark, sf_mid, tmp_dir):
    lines = spark.read.parquet(os.path.join(sf_mid, "query_lines.parquet"))
    files = sorted(r.log_file for r in lines.select("log_file").distinct().collect())
    store = TableStore(spark, tmp_dir)
    ingest_new_log_files(lines.where(F.col("log_file").isin(files[:2])), store)
    # A run that stopped after writing data but before recording its files:
    partial = lines.where(F.col("log_file").isin(files[:4]))
    ingest_new_log_files(partial, store, manifest="incremental/other_manifest")
    ingest_new_log_files(partial, store)
    final = ingest_new_log_files(lines, store)
    final = ingest_new_log_files(lines, store)  # a rerun changes nothing
    expected = parsed_queries(lines).select(*LINE_KEY, *QUERY_COLUMNS)
    assert final.count() == expected.count()
    assert final.exceptAll(expected).count() == 0
    assert expected.exceptAll(final).count() == 0


def test_labelled_csv_round_trip(spark, tmp_dir):
    rows = [
        (1710925310117, 28515421.0, 1710925309, "www.a.cn ", "", None, "a.cn", "198.51.100.85", 1.0),
        (1710925310118, 2.5e-7, 1, None, "ns1", "b", "cn", "10.0.0.1", 0.0),
    ]
    schema = "id bigint, min double, sec bigint, name string, thirdld string, sld string, tld string, src_ip string, label double"
    df = spark.createDataFrame(rows, schema)
    write_labelled_csv(df, tmp_dir + "/csv")
    back = read_labelled_csv(spark, tmp_dir + "/csv")
    expected = df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_log_files_numbered_per_file(spark, tmp_dir):
    os.makedirs(tmp_dir + "/logs")
    with open(tmp_dir + "/logs/query.log.1", "w") as f:
        f.write("first line\nsecond line\n\nfourth line\n")
    rows = read_log_files(spark, tmp_dir + "/logs").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "first line"), (2, "second line"), (3, ""), (4, "fourth line")]


def test_generator_is_repeatable_and_balanced(spark, sf_small):
    names = spark.read.parquet(os.path.join(sf_small, "name_list.parquet"))
    args = (["velmorra", "quistanh", "oxbrell"], ["198.51.100.84", "198.51.100.85", "198.51.100.86"], ["hexovar", "lintrum"])
    a = generate_training_set(spark, names, *args, minutes=2, seed=5)
    b = generate_training_set(spark, names.repartition(7), *args, minutes=2, seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    amp = a.where(F.col("src_ip").isin(args[1])).count() / n
    flood = a.where(F.col("sld").isin(args[0])).count() / n
    assert abs(amp - 0.25) < 0.01 and abs(flood - 0.25) < 0.01
    labels = a.where(F.col("sld").isin(args[0])).select((F.size(F.split("name", r"\.")) - 2).alias("k"))
    shares = {r.k: r["count"] / labels.count() for r in labels.groupBy("k").count().collect()}
    for k, w in zip((1, 2, 3, 4), (8, 12, 9, 3)):
        assert abs(shares[k] - w / 32) < 0.01
