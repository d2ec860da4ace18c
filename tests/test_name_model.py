"""Hand cases for the bigram model and name scores."""

import math

import pytest

from nxguard.operators.namemodel import fit_bigram_model, name_bigrams, score_names, score_per_occurrence


@pytest.fixture()
def model(spark):
    corpus = spark.createDataFrame([("ababab",), ("abc",)], "name string")
    return fit_bigram_model(corpus)


def test_model_weights(model):
    got = {r.pair: r.possibility for r in model.collect()}
    assert got == pytest.approx({"ab": 4 / 3, "ba": 2 / 3, "bc": 1 / 3})


def test_probabilities_sum_to_one(spark):
    corpus = spark.createDataFrame([("ababab",), ("abc",), ("x",)], "name string")
    m = fit_bigram_model(corpus, denominator="total")
    assert sum(r.possibility for r in m.collect()) == pytest.approx(1.0)


@pytest.mark.parametrize(
    "name, raw, feature",
    [
        ("ab", 0.287682, -1.245899),
        ("aba", -0.116645, 0.0),
        ("babc", 0.128148, -2.054572),
        ("zz", -25.328436, 0.0),
        ("zzz", 641.529671, 6.463855),
        ("a", 0.0, 0.0),
    ],
)
def test_scores(spark, model, name, raw, feature):
    s = score_names(spark.createDataFrame([(name,)], "name string"), model).first()
    assert s.score == pytest.approx(raw, abs=1e-6)
    assert s.log_score == pytest.approx(feature, abs=1e-6)


def test_mean_log(spark, model):
    s = {r.name: r.score for r in score_names(spark.createDataFrame([("ab",), ("zz",)], "name string"), model, method="mean_log").collect()}
    assert s == pytest.approx({"ab": 0.287682, "zz": -25.328436}, abs=1e-6)


def test_per_occurrence(spark, model):
    names = spark.createDataFrame([("zz",), ("zz",)], "name string")
    r = score_per_occurrence(names, score_names(names, model)).first()
    assert (r.occurrences, round(r.score, 6)) == (2, 641.529671)


def test_log_score_of_overflowing_product_is_finite(spark, model):
    name = "z" * 401  # 400 unseen pairs, an even number of negative factors
    s = score_names(spark.createDataFrame([(name,)], "name string"), model).first()
    assert s.score == math.inf
    assert s.log_score == pytest.approx(400 * math.log(-math.log(1e-11)), rel=1e-9)
    odd = score_names(spark.createDataFrame([(name[:-1],)], "name string"), model).first()
    assert (odd.score, odd.log_score) == (-math.inf, 0.0)


def test_bigrams_keep_slashes_and_dots(spark):
    rows = name_bigrams(spark.createDataFrame([("  A/b. ",), ("x",)], "name string")).collect()
    assert [(r.name, r.pos, r.pair) for r in rows] == [("a/b", 1, "a/"), ("a/b", 2, "/b")]


def test_cap_keeps_the_smallest_prepared_names(spark):
    from nxguard.operators.namemodel import cap_corpus

    raw = ["b.cn", " A.cn ", "a.cn.", "é.cn", "c.cn", "", "a.cn", "B.CN"]
    df = spark.createDataFrame([(n,) for n in raw], "name string").repartition(3)
    got = sorted(r.name for r in cap_corpus(df, 4).collect())
    prepared = sorted(n.strip().lower().rstrip(".").encode() for n in raw)
    assert got == sorted(p.decode() for p in prepared[:4])


def test_sorted_index_is_dense_and_ordered(spark):
    from nxguard.operators.ranking import sorted_index

    names = [f"n{i % 37:03d}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    rows = sorted((r.idx, r.name) for r in sorted_index(df, "name").collect())
    assert [i for i, _ in rows] == list(range(500))
    assert [n for _, n in rows] == sorted(names)
