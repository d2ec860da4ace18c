"""Name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(col: Column | str) -> Column:
    """Lower-case a query name and strip its trailing dots (``.`` becomes ``""``)."""
    return F.regexp_replace(F.lower(F.col(col) if isinstance(col, str) else col), r"\.+$", "")


def prepare_name(col: Column | str) -> Column:
    """Trim surrounding white space, lower-case and strip trailing dots.

    This is how corpus names and labelled names are prepared before they are
    split into bigrams or matched against scores.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), r"\.+$", "")
