"""Mixing sources to target weights by temperature, in DataFrame operations only.

A source's weight is its share of all tokens raised to an exponent between 1 (as
they are) and 0 (all alike), normalised. The exponent is found by repeated
section: each round tries evenly spaced exponents between two bounds in one small
aggregation over the sources and keeps the bracket that holds the target.

The largest source is used once. The others are used as often as their weights
ask: a part of a pass over the source, then whole passes. Each pass is a
permutation of its own, given by a hash of the id and the pass. The part takes
texts in the order of its permutation until their tokens reach the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import run_dir

#: Texts of a source are used at most so often on average.
MAX_PASSES = 1.5
SEED = 17
ROUNDS = 5
POINTS = 32
SLICES = 4096


def token_count(text: Column) -> Column:
    """Tokens of a text, counted as runs of non-space characters; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def _exponent(sizes: DataFrame, max_passes: float | None, min_entropy: float | None) -> float:
    """The smallest exponent that respects the repetition limit, or the largest that reaches the entropy."""
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / POINTS
        tries = sizes.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(POINTS))))
        exponent = F.lit(low) + F.col("k") * F.lit(step)
        raised = tries.withColumn("w", F.pow(F.col("tokens") / F.col("largest"), exponent))
        figures = raised.groupBy("k").agg(
            F.max(F.col("w") * F.col("largest") / F.col("tokens")).alias("passes"),
            (F.log(F.sum("w")) - F.sum(F.col("w") * F.log("w")) / F.sum("w")).alias("entropy"),
        )
        if min_entropy is None:
            k = figures.where(F.col("passes") <= F.lit(max_passes)).agg(F.min("k")).first()[0]
            k = POINTS if k is None else k
            low, high = low + max(k - 1, 0) * step, low + k * step
        else:
            k = figures.where(F.col("entropy") >= F.lit(min_entropy)).agg(F.max("k")).first()[0] or 0
            low, high = low + k * step, low + min(k + 1, POINTS) * step
    return high if min_entropy is None else low


def _settled(table: DataFrame, name: str) -> DataFrame:
    """Write a table of a row per source, so that joins know its size and leave the texts where they lie if it is small."""
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def mix_sources(
    texts: DataFrame, max_passes: float | None = MAX_PASSES, min_entropy: float | None = None,
    source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
) -> DataFrame:
    """Repeat texts so that the sources reach their temperature-mixed weights.

    Give either ``max_passes``, a limit on how often a source is used, or
    ``min_entropy``, the entropy (in nats) that the weights shall reach. Returns
    the rows of ``texts`` with all their columns but an old ``mix``, and ``mix``, a struct of pass (0
    for the part of a pass, then from 1), target_weight of the source and place,
    a number from 0 to 1: ordered by it, every stretch of the result holds the
    sources in about their weights. Each row appears at least once. Rows without
    a source form a source of their own; sources without tokens are used once.
    Rows with equal ids take part in the same passes.
    """
    if (max_passes is None) == (min_entropy is None):
        raise ValueError("give either max_passes or min_entropy")
    spark = texts.sparkSession
    points = F.lit(1 << 40)
    kept = [texts[c].alias(c) for c in texts.columns if c != "mix"]
    rows = texts.select(
        F.struct(*kept).alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(0), F.lit(SEED)), points).alias("order"),
    ).withColumn("slice", F.floor(F.col("order") / F.lit((1 << 40) / SLICES)))
    path = run_dir(spark, "source-sizes")
    rows.groupBy("source", "slice").agg(F.sum(token_count(F.col("text"))).alias("tokens")).write.parquet(path)
    slices = spark.read.schema("source string, slice bigint, tokens bigint").parquet(path).where("tokens > 0")

    sizes = slices.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    largest = sizes.agg(F.max("tokens")).first()[0] or 1
    sizes = sizes.withColumn("largest", F.lit(largest))
    exponent = _exponent(sizes, max_passes, min_entropy)
    weight = F.pow(F.col("tokens") / F.lit(largest), F.lit(exponent))
    total = sizes.agg(F.sum(weight)).first()[0] or 1.0
    plan = sizes.select(
        "source", "tokens", (weight / F.lit(total)).alias("target_weight"),
        F.greatest(weight * F.lit(largest) / F.col("tokens"), F.lit(1.0)).alias("passes"),
    ).withColumn("budget", (F.col("passes") - F.floor("passes")) * F.col("tokens"))

    # The part of a pass ends inside one slice of the permutation; only that slice is summed text by text.
    plan = _settled(plan, "source-plan")
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        slices.withColumn("end", F.sum("tokens").over(so_far))
        .join(plan.select(F.col("source").alias("s"), "budget"), F.col("source").eqNullSafe(F.col("s")))
        .where("end - tokens <= budget and budget < end")
        .select("s", F.col("slice").alias("last_slice"), (F.col("budget") - F.col("end") + F.col("tokens")).alias("room"))
    )
    last = _settled(last, "last-slices")
    running = Window.partitionBy("s").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("last_slice")))
    cut = (
        inside.withColumn("used", F.sum(token_count(F.col("text"))).over(running))
        .groupBy("s").agg(F.min(F.when(F.col("used") > F.col("room"), F.col("order"))).alias("cut"))
    )
    plan = plan.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), "passes", "target_weight", F.coalesce("cut", F.lit(0)).alias("cut")
    )
    plan = _settled(plan, "source-cuts")

    passes = F.coalesce("passes", F.lit(1.0))
    first = F.when(F.col("order") < F.col("cut"), 0).otherwise(1)
    used = rows.join(plan, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "row", "id", "target_weight", passes.alias("passes"), F.explode(F.sequence(first, F.floor(passes).cast("int"))).alias("pass")
    )
    share = F.pmod(F.xxhash64("id", "pass", F.lit(SEED)), points) / points
    begin = F.when(F.col("pass") == 0, 0.0).otherwise(F.col("passes") % 1 + F.col("pass") - 1)
    return used.select(
        "row.*",
        F.struct(
            "pass",
            F.coalesce("target_weight", F.lit(0.0)).alias("target_weight"),
            ((begin + share) / F.col("passes")).alias("place"),
        ).alias("mix"),
    )
