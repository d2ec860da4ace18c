"""Per-query feature tables for training and scoring.

The feature row of a query holds its minute-and-domain rates (``gpm``,
``nsp``, ``ipsp``), its minute-and-client rate (``ipc``), the shape of its
name (``name_len``, ``name_lvl``, ``is_ns``), the logged bigram ``score`` of
the name, and ``is_arpa`` (0.0 for reverse lookups).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nxguard.functions.features import is_arpa, is_nameserver, name_length, name_level, rule_tree
from nxguard.functions.text import prepare_name
from nxguard.operators.namemodel import attach_log_score
from nxguard.operators.stats import attach, client_stats, domain_stats

FEATURE_COLUMNS = [
    "min", "id", "sld", "name", "src_ip", "gpm", "nsp", "ipsp", "ipc",
    "name_len", "name_lvl", "is_ns", "score", "is_arpa", "label",
]
LOG_FEATURE_COLUMNS = [
    "log_file", "line_no", "minute", "sld", "name", "src_ip", "gpm", "nsp", "ipsp", "ipc",
    "name_len", "name_lvl", "is_ns", "score", "is_arpa", "label",
]
REPORT_COLUMNS = [
    "min", "id", "sld", "name", "gpm", "name_len", "name_lvl", "is_ns", "score", "is_arpa", "label", "prediction",
]


def add_name_features(df: DataFrame, name_col: str = "name", ld3_col: str = "ld3", sld_col: str = "sld") -> DataFrame:
    """``name_len``, ``name_lvl``, ``is_ns`` and ``is_arpa`` from columns of the row."""
    return df.withColumns(
        {
            "name_len": name_length(F.col(name_col)),
            "name_lvl": name_level(F.col(name_col)),
            "is_ns": is_nameserver(F.col(ld3_col)),
            "is_arpa": is_arpa(F.col(sld_col)),
        }
    )


def prepare_labelled(df: DataFrame) -> DataFrame:
    """Normalise labelled rows: ``n`` (prepared name, NULL as ``""``), ``s``, ``t3``.

    ``_has_name`` keeps whether the raw name was present, for ``nsp``.
    """
    return df.select(
        "*",
        F.coalesce(prepare_name(F.col("name")), F.lit("")).alias("_n"),
        F.lower(F.coalesce(F.col("sld"), F.lit(""))).alias("_s"),
        F.lower(F.coalesce(F.col("thirdld"), F.lit(""))).alias("_t3"),
        F.col("name").isNotNull().alias("_has_name"),
    )


def build_feature_table(labelled: DataFrame, scores: DataFrame, distinct_spaces: bool = False) -> DataFrame:
    """The per-query feature table of labelled rows; one row out per row in.

    Groups are rows of equal ``min`` and lower-cased ``sld`` (domain rates)
    and of equal ``min`` and ``src_ip`` (client rate). ``scores`` is the
    output of :func:`nxguard.operators.namemodel.score_names`.
    ``distinct_spaces=True`` counts distinct names and addresses for
    ``nsp`` and ``ipsp``.
    """
    rows = prepare_labelled(labelled).select(
        "min", "id", "src_ip", "label", "_n", "_s", "_t3",
        F.when(F.col("_has_name"), F.col("_n")).alias("_name_or_null"),
    )
    # Plain counts count rows whose name is present; distinct counts count the
    # distinct prepared names, where a missing name is the empty name.
    name_col = "_n" if distinct_spaces else "_name_or_null"
    dstats = domain_stats(rows, keys=("min", "_s"), distinct=distinct_spaces, name_col=name_col, ip_col="src_ip")
    cstats = client_stats(rows, keys=("min", "src_ip"))
    joined = attach(attach(rows, dstats, ["min", "_s"]), cstats, ["min", "src_ip"])
    featured = add_name_features(joined, "_n", "_t3", "_s")
    scored = attach_log_score(featured, scores, name_col="_n")
    return scored.select(
        "min", "id", F.col("_s").alias("sld"), F.col("_n").alias("name"), "src_ip",
        "gpm", "nsp", "ipsp", "ipc", "name_len", "name_lvl", "is_ns", "score", "is_arpa", "label",
    )


def log_features(queries: DataFrame, scores: DataFrame, victims: DataFrame | None = None) -> DataFrame:
    """The per-query feature table of parsed log queries, one row per query.

    ``queries`` is the parsed query table (each line once). ``victims`` is a
    one-column ``sld`` table of known victims for the label; without it the
    label is NULL.
    """
    base = queries.select("log_file", "line_no", "minute", "sld", "ld3", "name", "src_ip")
    dstats = domain_stats(base, keys=("minute", "sld"))
    cstats = client_stats(base, keys=("minute", "src_ip"))
    joined = attach(attach(base, dstats, ["minute", "sld"]), cstats, ["minute", "src_ip"])
    featured = add_name_features(joined, "name", "ld3", "sld")
    scored = attach_log_score(featured, scores, name_col="name")
    labelled = label_by_victims(scored, victims) if victims is not None else scored.withColumn(
        "label", F.lit(None).cast("double")
    )
    return labelled.select(*LOG_FEATURE_COLUMNS)


def victim_list(victim_domains: DataFrame) -> DataFrame:
    """Distinct victim second-level labels: trimmed, lower-cased, blanks dropped."""
    s = F.lower(F.regexp_replace(F.col("sld"), r"^\s+|\s+$", ""))
    return victim_domains.select(s.alias("victim")).where(F.col("victim").isNotNull() & (F.col("victim") != "")).distinct()


def label_by_victims(df: DataFrame, victims: DataFrame, sld_col: str = "sld") -> DataFrame:
    """``label`` 1.0 when the row's ``sld`` is a known victim, else 0.0.

    The victim list is a curated list; it is broadcast only if it stays small.
    """
    from nxguard.operators.joins import broadcast_if_small

    v = broadcast_if_small(victims.select(F.col("victim").alias("_victim")).distinct(), 100_000)
    joined = df.join(v, on=F.lower(F.col(sld_col)) == F.col("_victim"), how="left")
    return joined.withColumn("label", F.when(F.col("_victim").isNotNull(), 1.0).otherwise(0.0)).drop("_victim")


def rule_tree_predictions(rows: DataFrame, group_keys: list[str], count_col: str = "c") -> DataFrame:
    """Add ``c``, the group's row count, and the published tree's ``prediction``."""
    counts = rows.groupBy(*group_keys).agg(F.count(F.lit(1)).alias(count_col))
    joined = attach(rows, counts, group_keys)
    return joined.withColumn(
        "prediction",
        rule_tree(F.col(count_col), F.col("name_len"), F.col("name_lvl"), F.col("is_arpa")),
    )


def prediction_report(features: DataFrame) -> DataFrame:
    """Labelled feature rows with the published rule tree's prediction (12 columns)."""
    rows = features.withColumn("_g", F.col("sld"))
    return rule_tree_predictions(rows, ["min", "_g"], "_c").select(*REPORT_COLUMNS)


def level_domains(queries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per query and non-empty level k: ``level`` and ``domain`` (levels 1..k joined by ``|``).

    ``keep`` names extra columns to carry along, such as an event time.
    """
    levels = F.array("tld", "sld", "ld3", "ld4", "ld5")
    entries = F.filter(
        F.transform(
            F.sequence(F.lit(1), F.lit(5)),
            lambda k: F.struct(
                k.alias("level"),
                F.get(levels, k - 1).alias("_here"),
                F.array_join(F.slice(levels, 1, k), "|").alias("domain"),
            ),
        ),
        lambda e: e["_here"] != "",
    )
    extra = list(keep or [])
    return queries.select(*extra, "minute", "name", "src_ip", F.explode(entries).alias("e")).select(
        *extra, "minute", F.col("e.level").cast("int").alias("level"), F.col("e.domain").alias("domain"), "name", "src_ip"
    )


def approx_distinct(col: str, lg_k: int = 12) -> Column:
    """Distinct count from a DataSketches HLL sketch with ``2^lg_k`` buckets.

    The sketch counts exactly while a group is small (its list and set
    modes) and switches to HLL above that, with about ``1.04 / 2^(lg_k/2)``
    relative error (1.6% at the default). It merges map-side, so a hot group
    costs one sketch per task, and small groups stay small in memory. Spark's
    ``approx_count_distinct`` keeps full registers from the first value and
    can miscount groups of a few values when two of them share a register.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def level_spaces(queries: DataFrame, approx: bool = False) -> DataFrame:
    """Distinct names and client addresses per minute, level and domain.

    ``approx=True`` uses mergeable sketches (:func:`approx_distinct`) in
    place of exact distinct counts, which need every (group, value) pair
    shuffled.
    """
    rows = level_domains(queries)
    if approx:
        names = approx_distinct("name")
        clients = approx_distinct("src_ip")
    else:
        names = F.count_distinct("name")
        clients = F.count_distinct("src_ip")
    return rows.groupBy("minute", "level", "domain").agg(
        names.cast("long").alias("names"), clients.cast("long").alias("clients")
    )
