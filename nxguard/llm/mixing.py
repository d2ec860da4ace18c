"""Mix sources to target shares of tokens by entropy balancing.

Every document starts at rate 1. Among all rates that give each source its
target number of tokens, the ones closest to 1 in relative entropy are
exponentially tilted: ``exp(tilt * tokens)``, up to the most copies allowed,
with one tilt for each source. The tilts minimise a convex dual. Each Newton
step sums its slope and curvature over all documents. Rates are then rounded to
whole copies so that the tokens of each source still meet its target.

Documents of one source and length have the same rate, so the sums and the
rounding go over classes of equal documents. Their number grows with the
spread of lengths, not with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nxguard.operators.joins import broadcast_if_small
from nxguard.sources.store import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3

# The steps end when every source's words are this close to its target, and at the latest after so many.
CLOSE_ENOUGH = 1e-6
NEWTON_STEPS = 60

# A class with more documents than this is dealt into groups of about this many.
GROUP_ROWS = 20_000

# Sums of this type don't depend on the order of the rows, so reruns agree.
EXACT = "decimal(38,6)"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    the total of all sizes. A target stops at ``max_repeats`` times its
    source's size, and the excess goes to the others by weight. Sorted by the
    level at which each source fills up, the first source that the remaining
    level does not fill fixes the level for all that follow.
    """
    whole = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(whole.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    filled = sources.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * F.lit(float(max_repeats)))
    by_level = whole.orderBy(F.col("_most") / F.col("_weight"), F.col("source").isNull(), "source")
    below = F.coalesce(F.sum("_most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - below) / open_weight
    fits = filled.withColumn("_level", level).withColumn("_rank", F.row_number().over(by_level))
    first = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.struct("_rank", "_level"))).over(whole)
    target = F.least("_most", F.coalesce(first["_level"] * F.col("_weight"), F.col("_most")))
    return fits.withColumn("target", target).drop("_weight", "_most", "_level", "_rank")


def tilted_rate(max_repeats: int) -> Column:
    """Rate of a document from its ``size`` and its source's ``tilt``; 0 where the source has no target."""
    rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_repeats)))
    return F.when((F.col("target") > 0) | (F.col("source_size") == 0), rate).otherwise(F.lit(0.0))


def with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of each row's source; null is a source of its own."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(broadcast_if_small(named), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def solve_tilts(classes: DataFrame, sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``tilt`` to a table of ``source``, ``source_size`` and ``target``, from ``classes`` of ``source``, ``size``, ``docs``.

    Newton's method works on the logarithm of a source's words, which is nearly
    straight. If all documents had the shortest or the longest length, the tilt
    would be known; the true one lies between these two. A step that leaves
    this range, which every step narrows, goes to its geometric middle instead.
    """
    lengths = classes.where("size > 0").groupBy("source").agg(
        F.min("size").alias("_short"), F.max("size").alias("_long"), F.sum((F.col("docs") * F.col("size") * F.col("size")).cast(EXACT)).cast("double").alias("_squares")
    )
    ratio = F.when((F.col("target") > 0) & (F.col("source_size") > 0), F.log(F.col("target") / F.col("source_size"))).otherwise(F.lit(0.0))
    full = F.col("target") >= F.col("source_size") * (max_repeats * (1 - 1e-9))
    start = with_sources(lengths, sources).withColumn("_log", ratio).select(
        *sources.columns,
        F.when(full, F.col("_log") / F.col("_short")).otherwise(F.col("_log") * F.col("source_size") / F.col("_squares")).alias("tilt"),
        (F.col("_log") / F.col("_long")).alias("_near"),
        (F.col("_log") / F.col("_short")).alias("_far"),
    )
    rate, words = tilted_rate(max_repeats), F.col("docs") * F.col("size")
    now = start.checkpoint()
    for _ in range(NEWTON_STEPS):
        curved = F.when(rate < max_repeats, words * F.col("size") * rate).otherwise(F.lit(0.0))
        sums = with_sources(classes.where("size > 0"), now).groupBy(now.columns).agg(
            F.sum((words * rate).cast(EXACT)).cast("double").alias("_words"), F.sum(curved.cast(EXACT)).cast("double").alias("_slope")
        )
        weak = (F.col("_words") < F.col("target")) == (F.col("_far") > 0)
        moved = sums.withColumn("_near", F.when(weak, F.col("tilt")).otherwise(F.col("_near"))).withColumn("_far", F.when(weak, F.col("_far")).otherwise(F.col("tilt")))
        step = F.when((F.col("_slope") > 0) & (F.col("_words") > 0), F.col("tilt") - F.log(F.col("_words") / F.col("target")) * F.col("_words") / F.col("_slope"))
        inside = step.between(F.least("_near", "_far"), F.greatest("_near", "_far"))
        middle = F.signum("_far") * F.sqrt(F.col("_near") * F.col("_far"))
        off = F.when(F.col("target") > 0, F.abs(F.col("_words") / F.col("target") - 1)).otherwise(F.lit(0.0)) > CLOSE_ENOUGH
        next_tilt = F.when(~off, F.col("tilt")).when(inside, step).otherwise(middle)
        stepped = moved.select(*sources.columns, next_tilt.alias("tilt"), "_near", "_far", off.alias("_off")).checkpoint()
        now = stepped.drop("_off")
        if stepped.where("_off").isEmpty():
            break
    blank = with_sources(classes.where("size = 0").select("source").distinct(), sources.where("source_size = 0")).select(*sources.columns, F.lit(0.0).alias("tilt"))
    return now.select(blank.columns).unionByName(blank)


def class_copies(rated: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``class_copies``, the copies that all documents of a class get together.

    From long to short documents, the wanted copies add to a running sum, and a
    class gets the whole numbers that it passes. What the source's words then
    still miss or exceed is mended with its shortest documents, so that a source
    ends within about one short document of its target.
    """
    source = Window.partitionBy("source")
    wanted = (F.col("docs") * F.col("rate")).cast(EXACT)
    running = F.sum("_wanted").over(source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0))
    rounded = (
        rated.withColumn("_wanted", wanted)
        .withColumn("_running", running)
        .withColumn("_copies", (F.floor(F.col("_running") + 0.5) - F.floor(F.col("_running") - F.col("_wanted") + 0.5)).cast("long"))
        .withColumn("_miss", F.col("target") - F.sum(F.col("_copies") * F.col("size")).over(source))
    )
    room = F.when(F.col("_miss") > 0, F.col("docs") * max_repeats - F.col("_copies")).otherwise(F.col("_copies"))
    shorter = source.orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    mended = rounded.withColumn("_room", room).withColumn("_before", F.coalesce(F.sum(F.col("_room") * F.col("size")).over(shorter), F.lit(0)))
    fitting = F.floor(F.greatest(F.abs("_miss") - F.col("_before"), F.lit(0.0)) / F.greatest("size", F.lit(1)))
    change = F.when(F.col("size") > 0, F.least("_room", fitting) * F.signum("_miss").cast("long")).otherwise(0)
    return mended.withColumn("class_copies", F.col("_copies") + change).drop("_wanted", "_running", "_copies", "_miss", "_room", "_before")


def deal_copies(sizes: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``copies`` to every document: those of its class in equal parts, and one more for the first until none is left.

    Documents of a class come in the order of their group, a hash of ``doc_id``, then of ``doc_id``.
    """
    one_class = (F.col("source").eqNullSafe(F.col("_source"))) & (F.col("size") == F.col("_size"))
    named = classes.withColumnsRenamed({"source": "_source", "size": "_size"})
    group = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / GROUP_ROWS))
    dealt = sizes.join(broadcast_if_small(named), one_class).drop("_source", "_size").withColumn("_group", group)
    counts = dealt.where(F.col("docs") > GROUP_ROWS).groupBy("source", "size", "_group").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("source", "size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("_group").alias("_of"), F.sum("_rows").over(earlier).alias("_offset")).checkpoint()
    placed = dealt.join(broadcast_if_small(offsets), one_class & (F.col("_group") == F.col("_of")), "left")
    place = F.coalesce("_offset", F.lit(0)) + F.row_number().over(Window.partitionBy("source", "size", "_group").orderBy("doc_id"))
    more = (place <= F.pmod("class_copies", "docs")).cast("long")
    return placed.withColumn("copies", F.floor(F.col("class_copies") / F.col("docs")) + more)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Copies of each document in a mix that meets every source's target of words.

    Reads ``doc_id``, ``text`` and ``source`` and returns ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and
    ``taken`` (``size * copies``), one row for each row; repeated rows count as
    rows of their own. A source above its target loses long documents first,
    and one below it repeats them first. A null source is a source of its own.
    Null and blank texts have size 0 and take no words. Other columns are left
    out. An empty table gives an empty result. Same rows, same result.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    classes = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    sources = source_targets(classes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")), weights, max_repeats)
    tilted = solve_tilts(classes, sources.checkpoint(), max_repeats)
    rated = with_sources(classes, tilted).withColumn("rate", tilted_rate(max_repeats))
    mixed = deal_copies(sizes, class_copies(rated, max_repeats).checkpoint())
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )
