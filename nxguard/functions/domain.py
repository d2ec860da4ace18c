"""Domain levels of a query name.

A name is split on dots and reversed, top label first. When the second label
is a common second-level suffix (``com`` in ``example.com.cn``), the top two
labels are fused into one level written top first (``cn.com``), so that the
second-level domain is the registrant's label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-label suffix markers: the generic ones, then the regional codes used
# under the cn top level (41 entries).
SUFFIXES = (
    "ac com edu gov mil net org "
    "ah bj cq fj gd gs gx gz ha hb he hi hk hl hn jl js jx ln mo nm nx qh sc sd sh "
    "sn sx tj tw xj xz yn zj"
).split()

LEVEL_NAMES = ("tld", "sld", "ld3", "ld4", "ld5")


def reversed_labels(name: Column) -> Column:
    """Labels of a normalised name, top label first; ``""`` has none."""
    stripped = F.regexp_replace(name, r"\.+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.reverse(F.split(stripped, r"\.", -1))
    )


def fused_levels(labels: Column, only_under: str | None = None) -> Column:
    """Fuse the top two labels when the second is a suffix marker.

    ``only_under`` restricts fusing to one top label, such as ``"cn"``.
    """
    cond = (F.size(labels) >= 2) & F.get(labels, 1).isin(SUFFIXES)
    if only_under is not None:
        cond = cond & (F.get(labels, 0) == only_under)
    fused = F.concat(
        F.array(F.concat_ws(".", F.get(labels, 0), F.get(labels, 1))),
        F.slice(labels, 3, F.greatest(F.size(labels) - 2, F.lit(0))),
    )
    return F.when(cond, fused).otherwise(labels)


def level(levels: Column, k: int) -> Column:
    """Level ``k`` (1 = tld) or ``""`` past the end."""
    return F.coalesce(F.get(levels, k - 1), F.lit(""))
