"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words.  Its documents first get their certain whole copies;
the words still missing come from a sample without replacement.  For that each document
draws a random number u and is ranked by its odds ``u / (1 - u)`` divided by the odds of its
inclusion probability (a Pareto order sample); the documents ranked first are taken until the
target is full.  The sample's size is fixed in words, so a source meets its target up to a
remainder that is smaller than what the last, best-fitting documents leave.

Sources are never gathered or sorted as a whole: a document is taken if its rank lies below
its source's cut.  The cut is found from word totals of rank bins, then exactly within the
one bin that it falls in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.llm.staging import stored

WEIGHTS = (3.0, 1.0, 2.0)
BINS = 1 << 14


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the space and U+0009 to U+000D; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_odds(text: Column) -> Column:
    """Odds ratio that favours long texts: one more for each tenfold length, null and empty texts have 1."""
    return 1 + F.log10(1 + F.coalesce(F.length(text), F.lit(0)))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5, most_copies: int = 2
) -> DataFrame:
    """Target words of every source, from rows of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``total_share`` times all words.  No source gets more than ``most_copies`` times its
    size; the excess goes to the others by weight.  Full sources are those with the least
    room per unit of weight, so running sums in that order give the final shares at once.
    The table has one row per source, which is why one task may sort it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn(
        "room", F.col("source_size") * F.lit(float(most_copies))
    )
    before = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max(F.when(F.col("per_weight") * F.col("weight") < F.col("room"), F.col("per_weight")))
    return (
        weighed.withColumn("per_weight", left / weight_left)
        # The first source with room to spare fixes the level for all after it.
        .withColumn("level", F.coalesce(level.over(everything), F.lit(float("inf"))))
        .withColumn("target", F.least(F.col("room"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _place(odds_ratio: Column, draw: Column, share: Column) -> Column:
    """Position of a document in its source's sample order: rank bin, rank, draw.

    ``share`` is the inclusion probability that the source's missing words imply, and
    ``odds_ratio`` raises or lowers a single document's odds against it.
    """
    u = (F.shiftrightunsigned(draw, 12) + 0.5) / float(1 << 52)
    rank = u / (1 - u) / (share / (1 - share) * odds_ratio)
    return F.struct(F.floor(rank / (1 + rank) * BINS).alias("bin"), rank.alias("rank"), draw.alias("draw"))


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: whole copies for all, the last place taken, and the fillers.

    Fillers are documents behind the last place that fit into the words still missing,
    larger ones first and of equal sizes the one ranked first.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = (
        targets.withColumn("whole", copies.cast("int"))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("share", F.when(F.col("missing") > 0, F.col("missing") / F.col("source_size")))
    )
    same_source = F.col("source").eqNullSafe(F.col("of"))
    placed = (
        sizes.withColumnRenamed("source", "of")
        .join(wanted.where("share is not null").select("source", "share", "missing"), same_source)
        .withColumn("place", _place(F.col("odds_ratio"), F.col("draw"), F.col("share")))
        .select("source", "missing", "size", "place")
    )
    so_far = Window.partitionBy("source").orderBy("bin")
    border = (
        placed.groupBy("source", "missing", F.col("place.bin").alias("bin"))
        .agg(F.sum("size").alias("words"))
        .withColumn("end", F.sum("words").over(so_far))
        .where("end > missing and end - words <= missing")
        .select(F.col("source").alias("of"), F.col("bin").alias("cut_bin"), (F.col("end") - F.col("words")).alias("before"))
    )
    within = (
        placed.join(border, same_source & (F.col("place.bin") == F.col("cut_bin")))
        .withColumn("end", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place")))
        .where("end <= missing")
        .groupBy("of")
        .agg(F.max("place").alias("inner"), F.max("end").alias("inner_end"))
        .withColumnRenamed("of", "inner_of")
    )
    start = F.struct(F.col("cut_bin").alias("bin"), F.lit(-1.0).alias("rank"), F.lit(0).cast("long").alias("draw"))
    last = border.join(within, F.col("of").eqNullSafe(F.col("inner_of")), "left").select(
        "of", F.coalesce("inner", start).alias("last"), F.coalesce("inner_end", "before").alias("taken")
    )
    best = (
        placed.join(last, same_source)
        .where((F.col("place") > F.col("last")) & (F.col("size") <= F.col("missing") - F.col("taken")))
        .groupBy("of", "last", "missing", "taken", "size")
        .agg(F.min("place").alias("place"))
        .groupBy("of", "last", "missing", "taken")
        .agg(F.sort_array(F.collect_list(F.struct("size", "place.draw")), asc=False).alias("fitting"))
    )
    none = F.array().cast("array<bigint>")
    picked = F.aggregate(
        "fitting",
        F.struct((F.col("missing") - F.col("taken")).cast("double").alias("left"), none.alias("draws")),
        lambda done, doc: F.when(
            doc["size"] <= done["left"],
            F.struct((done["left"] - doc["size"]).alias("left"), F.concat(done["draws"], F.array(doc["draw"])).alias("draws")),
        ).otherwise(done),
    )
    fillers = best.select(F.col("of").alias("filled"), picked["draws"].alias("fillers"))
    return (
        wanted.join(last, same_source, "left")
        .join(fillers, F.col("of").eqNullSafe(F.col("filled")) & F.col("last").isNotNull(), "left")
        .select("source", "source_size", "target", "whole", "share", "last", F.coalesce("fillers", none).alias("fillers"))
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = 1.5,
    most_copies: int = 2,
    seed: int = 17,
    odds_ratio: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Decide how many copies of every document the mix takes; all columns and rows stay.

    Adds a struct column ``mix`` (replacing one of that name): ``size`` (words of the
    document), ``source_size`` and ``target`` (words of its source, and those that the mix
    wants from it) and ``copies``.  Texts without words get no copy.  ``odds_ratio``, a
    positive expression over the documents, makes some documents likelier than others of
    their source; by default all are equally likely.  The draw depends only on the id and
    ``seed``, so reruns agree; rows with one id share one draw and are taken together.  A
    null source is a source of its own.
    """
    ratio = F.lit(1.0) if odds_ratio is None else F.coalesce(odds_ratio.cast("double"), F.lit(1.0))
    keyed = documents.withColumn(
        "mix",
        F.struct(
            F.col(source_column).cast("string").alias("source"),
            word_count(F.col(text_column)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"),
            ratio.alias("odds_ratio"),
        ),
    )
    sizes = stored(keyed.select("mix.*"), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, total_share, most_copies), "mix-targets")
    cuts = stored(_cuts(sizes.where("size > 0"), targets), "mix-cuts").select(F.struct("*").alias("_cut"))

    place = _place(F.col("mix.odds_ratio"), F.col("mix.draw"), F.col("_cut.share"))
    sampled = (place <= F.col("_cut.last")) | F.array_contains("_cut.fillers", F.col("mix.draw"))
    copies = F.when(F.col("mix.size") > 0, F.col("_cut.whole") + F.coalesce(sampled.cast("int"), F.lit(0))).otherwise(0)
    return (
        keyed.join(cuts, F.col("mix.source").eqNullSafe(F.col("_cut.source")))
        .withColumn("mix", F.struct("mix.size", "_cut.source_size", "_cut.target", copies.cast("int").alias("copies")))
        .drop("_cut")
    )
