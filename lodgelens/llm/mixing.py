"""Mix sources to target weights by entropy balancing.

Each source has a token target. Among all document rates that meet it, entropy
balancing takes those closest to leaving every document as it is. The convex dual
has one multiplier per source, and the rates are ``exp(multiplier * size)``, scaled
and cut at the allowed number of repeats. Newton steps find the multipliers; each is
one aggregation over the distinct document sizes. Rates then become whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.llm.storage import small_side, written

_WORDS = r"[^\x20\x09-\x0D]+"
#: Sums are kept in whole 1024ths, so that they don't depend on the order of addition.
_UNIT = 1024
#: Documents that are rounded together, on average; larger sources are split by id.
_ROUNDED_TOGETHER = 5_000
_MAX_STEPS = 60


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Share all words among the sources by weight, at most ``max_repeats`` times their own.

    Weights repeat over the sources in code-point order, null last. What a full source
    can't take goes to the others by weight. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("rows"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.select("*", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).alias("weight"))
    sources = sources.withColumn("most", max_repeats * F.col("source_size"))
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - full_before) / weight_left
    sources = sources.select("*", level.alias("level"))
    level = F.max(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))).over(whole)
    return sources.select(
        "source", "rows", "source_size", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target")
    )


def _rate(max_repeats: int) -> Column:
    tilted = F.exp(F.least(F.col("multiplier") * F.col("size") / F.col("scale"), F.lit(50.0)))
    return F.when(F.col("full"), F.lit(float(max_repeats))).otherwise(F.least(tilted, F.lit(float(max_repeats))))


def _multipliers(sizes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Solve the dual of every source at once by Newton steps on the logarithm of its words.

    A step that would leave the interval known to hold the solution halves it instead.
    """
    counts = written(sizes.where("size > 0").groupBy("source", "size").agg(F.sum("rows").alias("count")), "size-counts")
    state = targets.where("source_size > 0").select(
        "*",
        (F.col("source_size") / F.col("rows")).alias("scale"),
        (F.col("target") >= max_repeats * F.col("source_size")).alias("full"),
        F.lit(0.0).alias("multiplier"),
        F.lit(-1e9).alias("low"),
        F.lit(1e9).alias("high"),
        F.lit(False).alias("solved"),
    )
    state = written(state, "multipliers")
    rate = _rate(max_repeats)
    whole = lambda x: F.sum(F.round(x * _UNIT).cast("long"))
    words = F.col("count") * F.col("size") * rate
    slope = F.when(rate < max_repeats, words * F.col("size") / F.col("scale")).otherwise(0.0)
    for _ in range(_MAX_STEPS):
        if state.where("not solved and not full").isEmpty():
            break
        sums = (
            counts.alias("c")
            .join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
            .groupBy("s.source")
            .agg(whole(words).alias("taken"), whole(slope).alias("slope"))
            .withColumnRenamed("source", "of")
        )
        goal = F.col("target") * _UNIT
        low = F.when(F.col("taken") < goal, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(F.col("taken") > goal, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.when(F.col("slope") > 0, F.col("taken") * F.log(F.col("taken") / goal) / F.col("slope"))
        # Without a usable step the interval is halved, or widened tenfold while one end is open.
        halved = (
            F.when(high > 1e8, F.greatest(low * 10, F.lit(1.0)))
            .when(low < -1e8, F.least(high * 10, F.lit(-1.0)))
            .otherwise((low + high) / 2)
        )
        near = F.abs(F.col("taken") - goal) <= F.greatest(goal * 1e-6, F.lit(float(_UNIT)))
        state = state.join(sums, F.col("source").eqNullSafe(F.col("of"))).select(
            "source",
            "rows",
            "source_size",
            "target",
            "scale",
            "full",
            F.when(F.col("solved") | near, F.col("multiplier"))
            .when((newton > low) & (newton < high), newton)
            .otherwise(halved)
            .alias("multiplier"),
            low.alias("low"),
            high.alias("high"),
            (F.col("solved") | near).alias("solved"),
        )
        state = written(state, "multipliers")
    return state.select("source", "scale", "full", "multiplier")


def _whole_copies(group: pa.Table) -> pa.Table:
    """Round rates to whole copies, long documents first, carrying the missing words onward.

    Shorter documents make up for what longer ones left, so a group misses its words by
    about half its shortest document.
    """
    group = group.sort_by([("size", "descending"), ("doc_id", "ascending"), ("content", "ascending")])
    copies, missing = [], 0.0
    for size, rate, rows in zip(*(group.column(name).to_pylist() for name in ("size", "rate", "rows"))):
        if size:
            missing += rate * size * rows
            copies.append(min(max(round(missing / size), int(rate) * rows), -int(-rate // 1) * rows))
            missing -= copies[-1] * size
        else:
            copies.append(rows)
    return group.drop_columns(["rate", "part"]).append_column("copies", pa.array(copies, pa.int64()))


def _distinct_plan(docs: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Plan the copies of each distinct ``(doc_id, source, content)``, ``content`` being a hash of the text.

    ``rows`` counts the equal rows of ``docs``, and ``copies`` is how often the mix takes them together.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORDS)), F.lit(0)).cast("long").alias("size")
    sizes = docs.select("doc_id", "source", F.xxhash64("text").alias("content"), size)
    sizes = written(sizes.groupBy(*sizes.columns).agg(F.count(F.lit(1)).alias("rows")), "sizes")
    targets = written(source_targets(sizes, weights, max_repeats), "targets")
    solved = _multipliers(sizes, targets, max_repeats).withColumnRenamed("source", "of")
    sources = written(targets.join(solved, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "rates")
    part = F.pmod(F.xxhash64("doc_id", "content"), F.ceil(F.col("s.rows") / _ROUNDED_TOGETHER)).alias("part")
    rate = F.coalesce(_rate(max_repeats), F.lit(1.0)).alias("rate")
    rated = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    rated = rated.select("doc_id", "d.source", "content", "size", "d.rows", "source_size", "target", rate, part)
    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in rated.drop("rate", "part").schema]
    return rated.groupBy("source", "part").applyInArrow(_whole_copies, ", ".join([*kinds, "copies long"]))


def mixing_plan(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Plan how often a mix takes each row of ``docs(doc_id, text, source)``.

    Returns ``doc_id, size, source_size, target, taken, copies``. Sizes are words, a null
    or blank text has none and stays once. Null is a source of its own. No row is taken more
    than ``max_repeats`` times. Equal rows share their copies as evenly as whole numbers allow;
    further columns are ignored. The same rows give the same plan, whatever their order.
    """
    plan = _distinct_plan(docs, weights, max_repeats)
    plan = plan.select("*", F.explode(F.sequence(F.lit(1), "rows")).alias("place"))
    share = F.floor(F.col("copies") / F.col("rows")) + (F.col("place") <= F.col("copies") % F.col("rows")).cast("long")
    plan = plan.withColumn("copies", share)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself: each document as often as the plan takes it, with all its columns.

    Ids may be missing or shared: a document is known by its id, source and text together. Of rows
    equal in these, one is repeated as often as the plan takes all of them.
    """
    plan = _distinct_plan(docs, weights, max_repeats).where("copies > 0")
    plan = written(plan.select(*(F.col(name).alias(f"_{name}") for name in ("doc_id", "source", "content", "copies", "rows"))), "mixing-plan")
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & docs["source"].eqNullSafe(F.col("_source"))
    same &= F.xxhash64(docs["text"]) == F.col("_content")
    single, repeated = (docs.join(small_side(plan.where(rows).drop("_rows")), same) for rows in ("_rows = 1", "_rows > 1"))
    taken = single.unionByName(repeated.dropDuplicates(["_doc_id", "_source", "_content"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixing plan for all documents: sources weigh 1, 2, 3 in turn, at most three repeats."""
    return mixing_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
