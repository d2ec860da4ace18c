"""Properties over generated labelled rows: row counts, cell sums, partition independence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nxguard.operators.evaluate import confusion_matrix
from nxguard.operators.features import build_feature_table, prediction_report
from nxguard.operators.namemodel import fit_bigram_model, score_names

SCHEMA = "id bigint, min double, sec bigint, name string, thirdld string, sld string, tld string, src_ip string, label double"

labels = st.sampled_from(["www", "ns1", "ns20", "ns21", "", None])
slds = st.sampled_from(["victim", "Victim", "in-addr", "other", "", None])
names = st.one_of(st.none(), st.text(alphabet="abcXY.-/ ", max_size=12))
rows = st.lists(
    st.tuples(
        st.integers(0, 5),  # id: repeats are allowed
        st.integers(0, 2).map(float),  # minute
        st.integers(0, 180),
        names,
        labels,
        slds,
        st.just("cn"),
        st.sampled_from(["10.0.0.1", "10.0.0.2", "198.51.100.84"]),
        st.sampled_from([0.0, 1.0]),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=rows)
def test_feature_rows_are_preserved_and_partition_free(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    model = fit_bigram_model(spark.createDataFrame([("www.victim.cn",), ("ns1.other.cn",)], "name string"))
    one = build_feature_table(df.coalesce(1), score_names(df, model))
    many = build_feature_table(df.repartition(4), score_names(df.repartition(3), model))
    assert one.count() == len(data)
    assert sorted(one.collect()) == sorted(many.collect())
    cells = confusion_matrix(prediction_report(one)).first()
    assert cells.tp + cells.tn + cells.fp + cells.fn == len(data)


GOOD_LINE = (
    "12-Mar-2024 15:07:36.685 queries: info: client 10.52.69.247#49198 (a.b.example.cn): "
    "query: a.b.example.cn IN A + (198.18.0.54)"
)


@st.composite
def mutated_lines(draw):
    # Made-up log lines: a valid line with random edits, some of them malformed.
    line = GOOD_LINE
    for _ in range(draw(st.integers(0, 3))):
        pos = draw(st.integers(0, len(line)))
        edit = draw(st.sampled_from(["insert", "delete"]))
        if edit == "insert":
            line = line[:pos] + draw(st.text(alphabet=" #():.-9aZ\\té{}\"", min_size=1, max_size=3)) + line[pos:]
        else:
            line = line[:pos] + line[pos + draw(st.integers(1, 4)):]
    return line


@SETTINGS
@given(lines=st.lists(mutated_lines(), min_size=1, max_size=40))
def test_every_line_is_parsed_or_rejected(spark, lines):
    from nxguard.operators.ingest import parse_query_lines

    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "log_file string, line_no bigint, line string")
    parsed, rejected = parse_query_lines(df)
    got_parsed = {r.line_no for r in parsed.select("line_no").collect()}
    got_rejected = {r.line_no: r.reason for r in rejected.select("line_no", "reason").collect()}
    assert got_parsed.isdisjoint(got_rejected)
    assert got_parsed | set(got_rejected) == set(range(len(lines)))
    assert set(got_rejected.values()) <= {"tokens", "shape", "client", "time"}
    for r in parsed.collect():
        assert r.ts is not None and r.minute is not None and 0 <= r.src_port <= 65535
