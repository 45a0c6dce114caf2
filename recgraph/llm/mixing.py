"""Weighted source mixing using hash-based sampling, without sorting the documents.

Each source's target is met by full epochs over the source plus one partial epoch, which samples
the documents whose hash is below a threshold. The threshold is found from a histogram of token
counts by hash prefix, refining only the bucket in which the budget runs out. Samples are nested:
a larger budget includes every document selected by a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.llm.frames import quoted, read_table
from recgraph.operators.joins import lookup
from recgraph.operators.ranking import with_preceding_sum
from recgraph.scratch import materialize, materialize_and_measure

HASH_BITS = 60
BITS_PER_LEVEL = 10

WEIGHT_CYCLE = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_document_sizes(
    documents: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Materialize each document's ``id``, ``source`` and ``size`` (default: words in ``text``)."""
    size = (
        word_count(F.col("text"))
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    columns = F.col(id_column), F.col(source_column).cast("string"), size
    return materialize(documents.select(*columns).toDF("id", "source", "size"))


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in name order, nulls last."""
    sources = materialize(sizes.select("source").distinct())
    ranked_sources = with_preceding_sum(
        sources, [], [F.col("source").asc_nulls_last()], F.lit(1)
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return ranked_sources.select(
        "source", weights[F.col("preceding") % len(cycle)].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_ratio: float = BUDGET_RATIO,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the sampling plan for each source.

    A budget of ``budget_ratio`` times the corpus size is allocated in proportion to ``weights``.
    Each source is capped at ``max_epochs`` times its size; the excess is redistributed, or left
    unused if all sources are capped. Each sample is within half a document of its target.

    Null is treated as a separate source, and sources without a positive weight are not sampled.
    Rows with the same id, including null, are sampled together. Empty input returns no rows.

    Returns ``source``, ``source_size``, ``target``, ``passes``, ``threshold`` and ``seed``.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _join_on_source(source_sizes, weights.select("source", "weight"), "left")
    sources, metrics = materialize_and_measure(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        ),
        size=F.sum("source_size"),
    )
    max_size = F.col("source_size") * float(max_epochs)
    target = _allocate_budget(sources, max_size, budget_ratio * (metrics["size"] or 0))
    full_epochs = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    )
    targets = sources.select(
        "source", "source_size", target.alias("target"), full_epochs.alias("passes")
    )
    remainders = targets.selectExpr("source", "target - passes * source_size AS wanted")
    thresholds = _find_hash_thresholds(
        sizes.withColumn("hash", _hash(F.col("id"), F.lit(seed))), remainders
    )
    plan = _join_on_source(targets, thresholds, "left").fillna(0, ["threshold"])
    return materialize(plan.withColumn("seed", F.lit(seed)))


def with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join ``plan`` on ``source`` and add the number of ``copies`` to emit for each ``id``."""
    in_partial_epoch = _hash(F.col("id"), F.col("seed")) < F.col("threshold")
    return _join_on_source(df, plan).withColumn(
        "copies", F.col("passes") + in_partial_epoch.cast("int")
    )


def apply_mix(
    documents: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Sample and repeat documents according to ``plan``, preserving all their columns."""
    keyed_documents = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        F.struct(*map(quoted, documents.columns)).alias("document"),
    )
    copies = F.array_repeat("document", F.col("copies").cast("int"))
    return with_copy_counts(keyed_documents, plan).select(F.inline(copies))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix of 1.5 times the corpus size."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    return with_copy_counts(
        sizes, plan_mix(sizes, assign_cyclic_weights(sizes))
    ).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def _allocate_budget(sources: DataFrame, max_size: Column, budget: float) -> Column:
    """Allocate ``budget`` by weighted water-filling, capping each source at ``max_size``."""
    level, weight = 0.0, F.col("weight")
    while True:
        is_capped = max_size <= weight * level
        capped_size, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(F.sum(F.when(is_capped, max_size)), F.sum(F.when(~is_capped, weight)))
            .first()
        )
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return F.least(max_size, weight * level)
        level = next_level


def _find_hash_thresholds(hashed_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source, find the hash threshold whose cumulative size is closest to ``wanted``."""
    pending = remainders.filter("wanted > 0").withColumn(
        "bucket", F.lit(0).cast("long")
    )
    thresholds = None
    for shift in range(HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        bucketed = hashed_sizes.withColumn(
            "bucket", F.shiftright("hash", shift + BITS_PER_LEVEL)
        )
        histogram = (
            lookup(bucketed, pending, ["source", "bucket"], "inner", nulls_match=True)
            .filter("size > 0")
            .groupBy("source", "wanted", F.shiftright("hash", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                (F.min("hash") < F.max("hash")).alias("divisible"),
            )
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("bucket")
        )
        boundaries, metrics = materialize_and_measure(
            histogram.withColumn(
                "wanted", F.col("wanted") - (cumulative_size - F.col("size"))
            ).filter("wanted > 0 AND wanted <= size"),
            divisible=F.count_if(F.col("divisible")),
        )
        include_bucket = (2 * F.col("wanted") >= F.col("size")).cast("long")
        resolved = boundaries.filter("NOT divisible").select(
            "source",
            F.shiftleft(F.col("bucket") + include_bucket, shift).alias("threshold"),
        )
        thresholds = resolved if thresholds is None else thresholds.union(resolved)
        if not metrics["divisible"]:
            break
        pending = boundaries.filter("divisible").select("source", "wanted", "bucket")
    return thresholds


def _hash(document_id: Column, seed: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(document_id, seed), 64 - HASH_BITS)


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup(df, lookup_df, ["source"], how, nulls_match=True)
