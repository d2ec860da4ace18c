"""Expressions over one resolver query-log line.

A well-formed line has 13 tokens separated by single spaces::

    12-Mar-2024 15:07:36.685 queries: info: client 10.52.69.247#49198 (a.example.cn): query: a.example.cn IN A + (198.18.0.54)

Tokens 0 and 1 are the date and time, 5 is ``address#port``, 6 is the
bracketed name the server inferred, 8 the query name, 9 to 11 class, type and
flags, and 12 the bracketed server address.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nxguard.functions.text import normalise_name

TOKEN_COUNT = 13

# English month abbreviations accepted in the date token.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

DATE_PATTERN = rf"^[0-9]{{2}}-({MONTHS})-[0-9]{{4}}$"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"
PORT_PATTERN = r"^[0-9]{1,5}$"

# Reasons, in the order the checks run.
REASONS = ("tokens", "shape", "client", "time")


def split_tokens(line: Column) -> Column:
    """Split on single spaces, keeping empty tokens (a doubled space makes one)."""
    return F.split(line, " ", -1)


def tok(tokens: Column, i: int) -> Column:
    """Token ``i`` (0-based) or NULL past the end."""
    return F.get(tokens, i)


def client_address(client: Column) -> Column:
    """Text before the last ``#`` of ``address#port``."""
    return F.regexp_extract(client, r"^(.*)#", 1)


def client_port_text(client: Column) -> Column:
    """Text after the last ``#`` of ``address#port``."""
    return F.substring_index(client, "#", -1)


def reject_reason(tokens: Column) -> Column:
    """First failing check of a tokenised line, or NULL when the line is well formed.

    ``tokens``: not exactly 13 tokens. ``shape``: token 6 is not ``(...):`` or
    token 12 is not ``(...)``. ``client``: token 5 lacks ``#``, an address
    before it, or a port of 1 to 5 digits up to 65535 after it. ``time``:
    tokens 0 and 1 are not a real ``dd-MMM-yyyy HH:mm:ss.SSS`` time.
    """
    t0, t1, t5, t6, t12 = (tok(tokens, i) for i in (0, 1, 5, 6, 12))
    shape_ok = (
        t6.startswith("(") & t6.endswith("):") & t12.startswith("(") & t12.endswith(")")
    )
    port = client_port_text(t5)
    client_ok = (
        (F.instr(t5, "#") > 0)
        & (F.length(client_address(t5)) > 0)
        & port.rlike(PORT_PATTERN)
        & (F.coalesce(port.try_cast("int"), F.lit(65536)) <= 65535)
    )
    time_ok = (
        t0.rlike(DATE_PATTERN)
        & F.try_to_date(t0, "dd-MMM-yyyy").isNotNull()
        & t1.rlike(TIME_PATTERN)
    )
    return (
        F.when(F.coalesce(F.size(tokens), F.lit(0)) != TOKEN_COUNT, F.lit("tokens"))
        .when(~shape_ok, F.lit("shape"))
        .when(~client_ok, F.lit("client"))
        .when(~time_ok, F.lit("time"))
    )


def day_millis(t1: Column) -> Column:
    """Milliseconds since midnight of an ``HH:mm:ss.SSS`` token."""
    h = F.substring(t1, 1, 2).cast("long")
    m = F.substring(t1, 4, 2).cast("long")
    s = F.substring(t1, 7, 2).cast("long")
    f = F.substring(t1, 10, 3).cast("long")
    return h * 3600000 + m * 60000 + s * 1000 + f


def epoch_millis(t0: Column, t1: Column) -> Column:
    """Epoch milliseconds of the line's clock read as UTC, whatever the session zone."""
    days = F.unix_date(F.try_to_date(t0, "dd-MMM-yyyy")).cast("long")
    return days * 86400000 + day_millis(t1)


def field_columns(tokens: Column) -> dict[str, Column]:
    """Typed fields of a well-formed tokenised line, by output name."""
    t = [tok(tokens, i) for i in range(TOKEN_COUNT)]
    t0, t1, t5, t6, t12 = t[0], t[1], t[5], t[6], t[12]
    return {
        "date": t0,
        "time": t1,
        "src_ip": client_address(t5),
        "src_port": client_port_text(t5).cast("int"),
        "infer_name": normalise_name(F.substring(t6, F.lit(2), F.length(t6) - 3)),
        "name": normalise_name(t[8]),
        "ntype": t[9],
        "qtype": t[10],
        "param": t[11],
        "ns_ip": F.lower(F.substring(t12, F.lit(2), F.length(t12) - 2)),
    }


def time_columns(t0: Column, t1: Column) -> dict[str, Column]:
    """Timestamp, epoch minute and the second/minute/millisecond-of-day buckets."""
    ms = epoch_millis(t0, t1)
    h = F.substring(t1, 1, 2).cast("long")
    m = F.substring(t1, 4, 2).cast("long")
    s = F.substring(t1, 7, 2).cast("long")
    return {
        "ts": F.timestamp_millis(ms),
        "minute": F.floor(ms / F.lit(60000)).cast("long"),
        "msec": day_millis(t1).cast("double"),
        "sec": (h * 3600 + m * 60 + s).cast("double"),
        "min": (h * 60 + m).cast("double"),
    }
