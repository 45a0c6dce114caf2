"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recgraph.scratch import materialize
from recgraph.session import get_shuffle_partitions

# Caps the filter broadcast by ``fetch_texts_by_id`` at 33 million bits, regardless of id count.
BIT_FILTER_WORDS = 1 << 19

MEMBERS_PER_SALT = 32

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and let Spark clean up its shuffle files, which are not read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def select_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid column name conflicts. Null text becomes empty."""
    return documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )


def select_texts_with_id(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null id, which results cannot reference."""
    return select_texts(documents, id_column, text_column).filter(
        F.col("id").isNotNull()
    )


def held_out(id_column: str, num_folds: int) -> Column:
    """Check whether a row is in the one fold of ``num_folds`` that is held out from training."""
    return F.crc32(F.col(id_column).cast("string")) % num_folds == 0


def with_group_stats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the smallest ``id`` and the size of each row's group, as ``first_id`` and ``group_size``.

    Groups are salted to handle skew: a task processes part of a hot key's rows, or one partial
    aggregate per salt, rather than the entire group. The key must not be null.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(num_salts)))
    subtotals = salted.groupBy(*key, "_salt").agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    )
    group_window = Window.partitionBy(*key)
    totals = subtotals.select(
        *key,
        "_salt",
        F.min("id").over(group_window).alias("first_id"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    return salted.join(totals, [*key, "_salt"]).drop("_salt")


def salted_group_join(
    members: DataFrame,
    groups: DataFrame,
    key: str,
    how: str = "inner",
    wide_groups: bool = False,
) -> DataFrame:
    """Join each member to its group's single row. Both sides must have the same ``group_size``.

    A large group's row is replicated once per salt and its members are distributed across the
    salts. If ``wide_groups`` is set, the members are the build side of a shuffle hash join, which
    avoids sorting the wide rows.
    """
    max_salts = F.lit(4 * get_shuffle_partitions(members.sparkSession))
    num_salts = F.least(F.ceil(F.col("group_size") / MEMBERS_PER_SALT), max_salts)
    salted_members = members.withColumn("_salt", F.pmod(F.xxhash64("id"), num_salts))
    replicated_groups = groups.withColumn("_salt", explode_range(num_salts)).drop(
        "group_size"
    )
    salted_members = (
        salted_members.hint("shuffle_hash") if wide_groups else salted_members
    )
    return salted_members.join(replicated_groups, [key, "_salt"], how).drop("_salt")


def explode_range(count: Column) -> Column:
    """Generate one row per integer from 0 to ``count - 1``. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def fetch_texts_by_id(texts: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Join the wide ``texts`` table to the narrow, materialized ``target_ids`` table on ``id``.

    A fixed-size, single-hash Bloom filter drops most non-matching texts before the shuffle. Too
    many ids saturate the filter, but the join still removes any false positives.
    """
    id_hash = F.xxhash64("id")
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(BIT_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = target_ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    candidates = texts.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word"
    )
    candidates = candidates.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )
    return candidates.join(target_ids.hint("shuffle_hash"), "id")


def most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest positive ``count`` in a materialized table.

    The cutoff comes from a log-scale histogram. Using ``limit`` would instead send up to
    ``max_rows`` rows from every partition to a single task.
    """
    log_bucket = F.floor(16 * F.log2("count"))
    histogram = sorted(counts.groupBy(log_bucket).count().collect(), reverse=True)
    running_totals = accumulate(row_count for _, row_count in histogram)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total > max_rows
        ),
        -1,
    )
    return counts.filter(log_bucket > cutoff)


def select_kept_documents(
    documents: DataFrame, keep_flags: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter documents using each row's id and ``kept`` in ``keep_flags``, preserving all columns.

    Rows with the same id and text are deduplicated, with a deterministic tie-break if their other
    columns differ. Rows with a null id have no flag and are always kept.
    """
    flags_by_id = keep_flags.groupBy(F.col(id_column).alias("id"))
    flags_by_id = flags_by_id.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("repeats")
    )
    affected_ids = materialize_and_release_shuffle(
        flags_by_id.filter("NOT kept OR repeats > 1")
    )
    keyed_documents = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(*map(quoted, documents.columns)).alias("document"),
    )
    text = F.coalesce(F.col("document")[text_column], F.lit(""))
    deduplicated = (
        fetch_texts_by_id(keyed_documents, affected_ids.filter("kept"))
        .groupBy("id", F.sha2(text, 256))
        .agg(F.min_by("document", F.md5(F.to_json("document"))).alias("document"))
    )
    unaffected = keyed_documents.join(affected_ids, "id", "left_anti")
    return unaffected.select("document.*").union(deduplicated.select("document.*"))


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")
