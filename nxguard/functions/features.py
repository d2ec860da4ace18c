"""Per-query feature expressions and the published rule tree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbered name-server labels ns1 .. ns20 that mark a name-server query.
NAMESERVER_LABELS = [f"ns{i}" for i in range(1, 21)]


def name_length(name: Column) -> Column:
    return F.length(name).cast("int")


def name_level(name: Column) -> Column:
    """Number of labels: dots plus one, 0 for an empty name (no suffix fusing)."""
    dots = F.length(name) - F.length(F.regexp_replace(name, r"\.", ""))
    return F.when(F.coalesce(name, F.lit("")) == "", F.lit(0)).otherwise(dots + 1).cast("int")


def is_nameserver(ld3: Column, max_n: int = 20, invert: bool = False) -> Column:
    """1.0 when the third level is one of ``ns1`` .. ``ns<max_n>``, else 0.0.

    ``invert=True`` swaps the two values.
    """
    labels = NAMESERVER_LABELS if max_n == 20 else [f"ns{i}" for i in range(1, max_n + 1)]
    hit = F.lower(F.coalesce(ld3, F.lit(""))).isin(labels)
    return F.when(hit, F.lit(0.0 if invert else 1.0)).otherwise(F.lit(1.0 if invert else 0.0))


def is_arpa(sld: Column) -> Column:
    """0.0 for a reverse lookup under ``in-addr``, else 1.0."""
    return F.when(F.lower(sld) == "in-addr", F.lit(0.0)).otherwise(F.lit(1.0))


def log_count(n: Column) -> Column:
    """Natural log of a count; NULL for a count of 0."""
    return F.when(n > 0, F.log(n.cast("double")))


# The published depth-5 tree restated over the query count c of the row's
# minute and domain: its gpm thresholds are ln 7, ln 12 and ln 96.
RULE_SINGLE_BURST = 96
RULE_MID_LOW, RULE_MID_HIGH = 12, 96
RULE_LOW_LOW, RULE_LOW_HIGH = 7, 12
RULE_LEN_LOW, RULE_LEN_HIGH = 23, 27
RULE_MAX_LEVEL = 4


def rule_long_name(name_len: Column) -> Column:
    return (name_len > RULE_LEN_LOW) & (name_len <= RULE_LEN_HIGH)


def rule_tree(c: Column, name_len: Column, name_lvl: Column, arpa: Column) -> Column:
    """1.0 when one of the three attack leaves of the published tree holds."""
    return (
        F.when((c > RULE_SINGLE_BURST) & (arpa == 1.0), F.lit(1.0))
        .when(
            (c > RULE_MID_LOW) & (c <= RULE_MID_HIGH) & rule_long_name(name_len)
            & (name_lvl <= RULE_MAX_LEVEL),
            F.lit(1.0),
        )
        .when((c > RULE_LOW_LOW) & (c <= RULE_LOW_HIGH) & rule_long_name(name_len), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def rule_tree_flag_count(total: Column, not_arpa: Column, long_shallow: Column, long_any: Column) -> Column:
    """Flagged queries of one group from its counts, without revisiting its rows.

    Within a group every row shares ``c = total``, so the leaf that applies is
    fixed by ``total`` and the flagged rows are those matching that leaf's
    row conditions, which were counted per group.
    """
    return (
        F.when(total > RULE_SINGLE_BURST, not_arpa)
        .when(total > RULE_MID_LOW, long_shallow)
        .when(total > RULE_LOW_LOW, long_any)
        .otherwise(F.lit(0))
        .cast("long")
    )


def rule_tree_group_counts(name_len: Column, name_lvl: Column, arpa: Column) -> list[Column]:
    """Aggregates that :func:`rule_tree_flag_count` needs, in its argument order."""
    return [
        F.count(F.lit(1)).alias("_total"),
        F.count_if(arpa == 1.0).alias("_not_arpa"),
        F.count_if(rule_long_name(name_len) & (name_lvl <= RULE_MAX_LEVEL)).alias("_long_shallow"),
        F.count_if(rule_long_name(name_len)).alias("_long_any"),
    ]
