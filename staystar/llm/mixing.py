"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the number of times that the mix should take it.
Of all rates that reach each source's target, those closest to taking all
documents alike are an exponential tilt by document size.  The tilt of each
source solves a convex dual problem by Newton steps over counts by source and
size; rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staystar.llm.tables import stored

MOST = 2  # copies that the mix takes of one document
WORD = r"[^\x20\x09-\x0D]+"
FEW = 8  # files of a table with one row a source


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float = MOST) -> DataFrame:
    """Targets (source, source_size, target): ``share`` of all sizes, split by weights that repeat over the sources.

    Sources go by code point, null last.  No target exceeds ``most`` times its
    source's size; what lies above is shared among the others by weight.  The
    table has one row a source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    each = F.element_at(F.array(*map(F.lit, map(float, weights))),
                        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = most * F.col("source_size")
    # Sources reach their limit in the order of limit / weight; the rest shares what is left at an equal level.
    ranked = totals.withColumn("weight", each).withColumn("limit", limit.cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levels = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    first_open = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)
    common = F.coalesce(first_open["level"], F.lit(float("inf")))
    return levels.withColumn("common", common).select(
        "source", "source_size", F.least("limit", F.col("common") * F.col("weight")).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    """Copies between 0 and MOST; at a tilt of 0 every document is taken once."""
    return MOST / (1 + F.exp(-tilt * size))


def tilts(classes: DataFrame, targets: DataFrame, steps: int = 40, near: float = 1e-6) -> DataFrame:
    """The tilt of each source whose sizes, times their rates, add up to its target.

    ``classes`` counts documents by (source, size).  A source at target 0 or at
    its limit needs no tilt: none or all of its copies are taken (-inf, inf).
    Newton steps that leave the bracket found so far fall back to its middle.
    """
    goal = targets.select("source", F.col("target").alias("goal"), F.col("source_size").alias("whole"))
    counted = stored(classes.where("size > 0").join(goal, classes["source"].eqNullSafe(goal["source"]))
                     .select(classes["source"], "size", "n", "goal", "whole"), "mix-classes")
    # Sizes are measured in the source's mean size, which keeps the problem well scaled.
    # They are written as files, whose known size lets joins broadcast them rather than shuffle the counts.
    state = stored(
        counted.groupBy("source").agg(F.first("goal").alias("goal"), F.first("whole").alias("whole"),
                                      (F.first("whole") / F.sum("n")).alias("mean"))
        .withColumn("fixed", F.when(F.col("goal") <= 0, -float("inf"))
                    .when(F.col("goal") >= MOST * F.col("whole") * (1 - 1e-12), float("inf")))
        .select("source", "goal", "whole", "mean", "fixed", F.coalesce("fixed", F.lit(0.0)).alias("tilt"),
                F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"), F.col("fixed").isNotNull().alias("done"))
        .coalesce(FEW), "mix-tilts")
    for _ in range(steps):
        if state.where(~F.col("done")).isEmpty():
            break
        s = state.alias("s")
        x = F.col("c.size") / F.col("s.mean")
        rate = _rate(F.col("s.tilt"), x)
        sums = (counted.alias("c").join(s.where(~F.col("s.done")), F.col("c.source").eqNullSafe(F.col("s.source")))
                .groupBy(F.col("s.source").alias("source"))
                .agg(F.sum(F.col("c.n") * F.col("c.size") * rate).alias("got"),
                     F.sum(F.col("c.n") * F.col("c.size") * x * rate * (1 - rate / MOST)).alias("slope")))
        g = sums.alias("g")
        over = F.col("got") > F.col("goal")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - (F.col("got") - F.col("goal")) / F.greatest("slope", F.lit(1e-300))
        moved = (s.join(g, F.col("s.source").eqNullSafe(F.col("g.source")), "left")
                 .select("s.*", "got", "slope")
                 .withColumn("ends", F.abs(F.col("got") - F.col("goal")) <= near * F.col("whole"))
                 .withColumn("new_low", low).withColumn("new_high", high).withColumn("newton", newton))
        inside = (F.col("newton") > F.col("new_low")) & (F.col("newton") < F.col("new_high"))
        stays = F.col("done") | F.col("ends")
        state = stored(moved.select(
            "source", "goal", "whole", "mean", "fixed",
            F.when(stays, F.col("tilt"))  # rounded, so that the order in which tasks add up doesn't matter
            .otherwise(F.round(F.when(inside, F.col("newton")).otherwise((F.col("new_low") + F.col("new_high")) / 2), 9))
            .alias("tilt"),
            F.when(stays, F.col("low")).otherwise(F.col("new_low")).alias("low"),
            F.when(stays, F.col("high")).otherwise(F.col("new_high")).alias("high"), stays.alias("done"))
                       .coalesce(FEW), "mix-tilts")
    return state.select("source", (F.col("tilt") / F.col("mean")).alias("tilt"))


def mixed(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", per_bucket: int = 20_000) -> DataFrame:
    """``docs`` with ``target`` and ``copies`` (0 to 2), so that each source's sizes add up to its target.

    ``docs`` needs (doc_id, source, size).  Within a source, classes of equal
    size take turns from the largest on, so the rounding of one makes up for
    the other; what is then missing or too much stays under one document's
    size, and changes of single documents shrink it further.  Documents of one
    size are dealt over buckets of about ``per_bucket`` rows, so no class is
    ordered as a whole.  Documents without words are taken once.
    """
    buckets = max(1, -(-docs.count() // per_bucket))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("bucket")), F.lit(buckets))
    dealt = docs.withColumn("bucket", place)
    counts = stored(dealt.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), "mix-counts")
    classes = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    tilt = tilts(classes, targets)
    goal = targets.select("source", "source_size", "target")
    info = (goal.alias("t").join(tilt.alias("k"), F.col("t.source").eqNullSafe(F.col("k.source")), "left")
            .select("t.*", F.col("k.tilt").alias("tilt")))
    rated = (classes.alias("c").join(info.alias("i"), F.col("c.source").eqNullSafe(F.col("i.source")))
             .select("c.*", "i.source_size", "i.target",
                     F.when(F.col("size") == 0, 1.0).otherwise(_rate(F.col("tilt"), F.col("size"))).alias("rate")))
    down = Window.partitionBy("source").orderBy(F.col("size").desc())
    upto = F.round(F.sum(F.col("n") * F.col("rate")).over(down), 0).cast("long")
    turned = rated.withColumn("upto", upto).withColumn("total", F.col("upto") - F.coalesce(F.lag("upto").over(down), F.lit(0)))
    # One class each is moved to close the gap that rounding leaves; twice.
    for _ in range(2):
        turned = _closer(stored(turned.select("source", "size", "n", "source_size", "target", "total"), "mix-turns"))
    across = Window.partitionBy("source", "size").orderBy("bucket")
    rows = (counts.alias("b").join(turned.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source"))
                                   & (F.col("b.size") == F.col("c.size")))
            .select("b.*", "c.source_size", "c.target", F.col("c.n").alias("all_n"), "c.total"))
    share = F.floor(F.col("total") * F.sum("b_n").over(across) / F.col("all_n"))
    spread = (rows.withColumnRenamed("n", "b_n").withColumn("reached", share)
              .withColumn("take", F.col("reached") - F.coalesce(F.lag("reached").over(across), F.lit(0))))
    place_in = Window.partitionBy("source", "size", "bucket").orderBy(F.xxhash64(id_col), id_col)
    d, s = dealt.withColumn("turn", F.row_number().over(place_in)).alias("d"), spread.alias("s")
    joined = d.join(s, F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.size") == F.col("s.size"))
                    & (F.col("d.bucket") == F.col("s.bucket")))
    every = F.floor(F.col("take") / F.col("b_n"))
    return joined.select(*[F.col(f"d.`{c}`") for c in docs.columns], "source_size", "target",
                         (every + (F.col("turn") <= F.col("take") - every * F.col("b_n")).cast("long")).alias("copies"))


def _closer(turned: DataFrame) -> DataFrame:
    """Take one more or one fewer copy from the size class that brings its source nearest to the target."""
    gap = turned.groupBy("source").agg((F.first("target") - F.sum(F.col("total") * F.col("size"))).alias("gap"))
    both = (turned.alias("t").join(gap.alias("g"), F.col("t.source").eqNullSafe(F.col("g.source")))
            .select("t.*", "gap", F.signum("gap").cast("long").alias("step")))
    possible = (F.col("total") + F.col("step")).between(0, MOST * F.col("n"))
    left = F.abs(F.abs("gap") - F.col("size"))
    best = (both.where(possible & (left < F.abs("gap")) & (F.col("size") > 0))
            .groupBy("source").agg(F.min_by("size", F.struct(left, "size")).alias("best"),
                                   F.first("step").alias("step")))
    return (turned.alias("t").join(best.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")), "left")
            .select("t.source", "size", "n", "source_size", "target",
                    (F.col("total") + F.when(F.col("size") == F.col("best"), F.col("step")).otherwise(0)).alias("total")))
