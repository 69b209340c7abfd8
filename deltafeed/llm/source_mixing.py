"""Mixes sources of documents to target weights by repeating or thinning documents.

Sizes are words. Every source has a weight and gets that share of all words,
but never more than MAX_REPEATS times its own size; what a source cannot use is
shared out again by weight. The source's repetition rate is its target over its
size. Each document is then taken floor(rate) times, and once more with a
probability equal to the fraction, decided by a hash of its id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deltafeed.llm.staging import staged
from deltafeed.llm.words import word_count

MAX_REPEATS = 3

# Documents are told apart by this many different draws.
DRAWS = 1 << 14


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to sources given as ``source``, ``source_size`` and ``weight``.

    A source gets its weight times a common level, or its limit if that is
    lower. The level rises until all words are shared; each step caps at least
    one more source, and only two sums reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        capped = limit <= F.col("weight") * F.lit(level)
        left = sizes.agg(
            F.sum(F.when(capped, limit).otherwise(0.0)).alias("used"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if not left["weight"]:
            break
        raised = (total - left["used"]) / left["weight"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sizes.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def draw(doc_id: Column, seed: int) -> Column:
    """A number from 0 to DRAWS - 1 that depends on nothing but the id and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(DRAWS))


def cut_offs(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Per source, the draw below which a document gets its extra copy.

    With even sizes this is the fraction of all draws. A few long documents can
    upset that, so the cut-off is where the words of the documents drawn so far
    come nearest to the fraction of the source's words.
    """
    drawn = sizes.groupBy("source", draw(F.col("doc_id"), seed).alias("draw")).agg(F.sum("size").alias("size"))
    words = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    missing = F.col("target") - F.floor(F.col("rate")) * F.col("source_size")
    steps = drawn.withColumn("words", words).join(targets, F.col("source").eqNullSafe(F.col("mixed")))
    return steps.groupBy("mixed", "source_size", "target", "rate").agg(
        F.min(F.struct(F.abs(F.col("words") - missing), F.col("draw") + 1)).alias("nearest"), F.first(missing).alias("missing")
    ).select(
        "mixed", "source_size", "target", "rate",
        F.when(F.col("nearest.col1") < F.col("missing"), F.col("nearest.col2")).otherwise(0).alias("cut_off"),
    )


def measure_sizes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of each document; null texts have no words."""
    return staged(spark, docs.select("doc_id", "source", word_count(docs["text"]).alias("size")), "mixing-sizes")


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source``, ``source_size`` and ``weight``: the weights in turn over the sources by name, null last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.lit(list(weights)), place % len(weights) + 1).cast("double"))


def mixing_plan(spark: SparkSession, sizes: DataFrame, weighted: DataFrame, seed: int = 0, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source (``mixed``) with its size, target, rate and cut-off.

    ``sizes`` has doc_id, source and size; ``weighted`` has source, source_size
    and weight. A source without words keeps its documents once.
    """
    targets = source_targets(weighted, max_repeats).select(F.col("source").alias("mixed"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    return staged(spark, cut_offs(sizes, targets.withColumn("rate", rate), seed), "mixing-plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with their source's row of the plan and ``copies``, how often each is taken.

    Documents without a source form one source. Rows that repeat a doc_id share
    its draw. No rows give no rows.
    """
    extra = (draw(docs["doc_id"], seed) < F.col("cut_off")).cast("long")
    return docs.join(plan, docs["source"].eqNullSafe(plan["mixed"])).withColumn("copies", F.floor("rate").cast("long") + extra)


def mix_documents(spark: SparkSession, docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken; sources weigh 1, 2, 3 in turn by name."""
    sizes = measure_sizes(spark, docs)
    plan = mixing_plan(spark, sizes, staged(spark, cycled_weights(sizes), "mixing-weights"), seed)
    plan = plan.select(*(F.col(c).alias(f"plan_{c}") for c in plan.columns))
    extra = (draw(docs["doc_id"], seed) < F.col("plan_cut_off")).cast("int")
    times = F.floor("plan_rate").cast("int") + extra
    taken = docs.join(plan, docs["source"].eqNullSafe(F.col("plan_mixed")))
    repeated = taken.select(*(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), times)).alias("copy"))
    return repeated.drop("copy")


def run_source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each of the ``documents``; sources weigh 1, 2, 3 in turn by name."""
    sizes = measure_sizes(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
    plan = mixing_plan(spark, sizes, staged(spark, cycled_weights(sizes), "mixing-weights"))
    return with_copies(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
