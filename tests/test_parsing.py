"""Hand cases for log-line validation, field extraction, time buckets and domain levels."""

import datetime

import pytest
from pyspark.sql import functions as F

from nxguard.operators.ingest import add_domain_levels, parse_query_lines

GOOD = (
    "12-Mar-2015 15:04:05.175 queries: info: client 198.51.100.7#39185 (Mail.Example.com.cn): "
    "query: Mail.Example.com.cn IN A - (192.0.2.53)"
)


def lines_df(spark, lines):
    return spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "log_file string, line_no bigint, line string")


def test_fields_and_time_buckets(spark):
    q, bad = parse_query_lines(lines_df(spark, [GOOD]))
    assert bad.count() == 0
    r = q.first()
    assert (r.sec, r.min, r.msec) == (54245.0, 904.0, 54245175.0)
    assert (r.src_ip, r.src_port, r.ns_ip) == ("198.51.100.7", 39185, "192.0.2.53")
    assert r.name == r.infer_name == "mail.example.com.cn"
    assert (r.ntype, r.qtype, r.param) == ("IN", "A", "-")
    assert (r.tld, r.sld, r.ld3, r.ld4, r.ld5) == ("cn.com", "example", "mail", "", "")
    # The line's clock is read as UTC whatever the session zone.
    assert r.minute == int(datetime.datetime(2015, 3, 12, 15, 4, tzinfo=datetime.timezone.utc).timestamp()) // 60


@pytest.mark.parametrize(
    "line, reason",
    [
        ("", "tokens"),
        (GOOD.rsplit(" ", 1)[0], "tokens"),
        (GOOD + " extra", "tokens"),
        (GOOD.replace("(Mail.Example.com.cn):", "Mail.Example.com.cn:"), "shape"),
        (GOOD.replace("(192.0.2.53)", "192.0.2.53"), "shape"),
        (GOOD.replace("198.51.100.7#39185", "198.51.100.7"), "client"),
        (GOOD.replace("#39185", "#port"), "client"),
        (GOOD.replace("#39185", "#65536"), "client"),
        (GOOD.replace("#39185", "#123456"), "client"),
        (GOOD.replace("198.51.100.7#39185", "#53"), "client"),
        (GOOD.replace("15:04:05.175", "24:00:00.000"), "time"),
        (GOOD.replace("15:04:05.175", "15:04:5.1"), "time"),
        (GOOD.replace("12-Mar-2015", "30-Feb-2015"), "time"),
        (GOOD.replace("12-Mar-2015", "12-03-2015"), "time"),
    ],
)
def test_rejects_with_first_reason(spark, line, reason):
    q, bad = parse_query_lines(lines_df(spark, [line]))
    assert q.count() == 0
    assert [r.reason for r in bad.collect()] == [reason]


def test_doubled_space_makes_an_empty_token(spark):
    # 13 tokens with an empty one: only the checked tokens matter.
    q, bad = parse_query_lines(lines_df(spark, [GOOD.replace("IN A -", "IN  A")]))
    assert (q.count(), bad.count()) == (1, 0)
    assert q.first().qtype == ""


def test_doubled_space_counts_as_extra_token(spark):
    _, bad = parse_query_lines(lines_df(spark, [GOOD.replace("queries: info:", "queries:  info:")]))
    assert [r.reason for r in bad.collect()] == ["tokens"]


def test_ipv6_client_passes(spark):
    q, bad = parse_query_lines(lines_df(spark, [GOOD.replace("198.51.100.7#39185", "2001:db8::1#53")]))
    assert bad.count() == 0
    r = q.first()
    assert (r.src_ip, r.src_port) == ("2001:db8::1", 53)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("www.example.cn", ("cn", "example", "www", "", "")),
        ("Mail.Example.com.cn", ("cn.com", "example", "mail", "", "")),
        ("com.cn", ("cn.com", "", "", "", "")),
        ("www.sh.com", ("com.sh", "www", "", "", "")),
        ("example.cn.", ("cn", "example", "", "", "")),
        ("a..cn", ("cn", "", "a", "", "")),
        ("localhost", ("localhost", "", "", "", "")),
        (".", ("", "", "", "", "")),
        ("7.2.0.192.in-addr.arpa", ("arpa", "in-addr", "192", "0", "2")),
    ],
)
def test_domain_levels(spark, name, expected):
    df = spark.createDataFrame([(name,)], "name string")
    r = add_domain_levels(df.withColumn("name", F.regexp_replace(F.lower("name"), r"\.+$", ""))).first()
    assert (r.tld, r.sld, r.ld3, r.ld4, r.ld5) == expected


@pytest.mark.parametrize(
    "name, expected",
    [
        ("www.sh.com", ("com", "sh", "www")),
        ("Mail.Example.com.cn", ("cn.com", "example", "mail")),
        ("com.cn", ("cn.com", "", "")),
        ("localhost", ("localhost", "", "")),
    ],
)
def test_domain_levels_only_under_cn(spark, name, expected):
    df = spark.createDataFrame([(name.lower(),)], "name string")
    r = add_domain_levels(df, only_under="cn").first()
    assert (r.tld, r.sld, r.ld3) == expected


def test_line_read_twice_counts_once(spark):
    from nxguard.operators.ingest import parsed_queries

    df = spark.createDataFrame(
        [("f", 1, GOOD), ("f", 1, GOOD), ("f", 2, GOOD)], "log_file string, line_no bigint, line string"
    )
    assert parsed_queries(df).count() == 2
