"""Skew-resistant equi-joins.

* ``lookup``: fact-to-dimension join whose skewed partitions adaptive execution (AQE) can split.
* ``salted_lookup``: lookup for materialized tables that detects and salts hot keys up front.
* ``daily_lookup``: lookup by key and day, with values packed by quarter for the shuffle.
* ``grouped_lookup``: lookup on a composite key, partitioned by only part of that key.
* ``tiled_join``: many-to-many join for keys with a small input but a large output.
* ``tiled_pairs``: tiled self-join that emits each unordered pair once.

None of them drops rows to reduce skew. Only the bounded hot key list is broadcast explicitly.
Broadcasting a data table is left to Spark's size estimate, except for composite join keys.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recgraph.config import Period
from recgraph.scratch import materialize_and_measure
from recgraph.session import get_shuffle_partitions

# Target rows per salt bucket, of which about 25 appear in the sample.
ROWS_PER_SALT = 250_000
SAMPLED_ROWS_PER_SALT = 25

# More salts than this would replicate dimension rows without reducing skew further.
SALTS_PER_PARTITION = 8

# A table below this size fits in a single task, so hot key detection is skipped.
SMALL_TABLE_BYTES = 16 << 20

# Spark estimates table size from files, where composite keys (e.g. every channel on every day) can
# compress to under a byte per row. With such keys, only files below this size are safe to broadcast.
TINY_TABLE_BYTES = 256 << 10

# Maximum number of narrow rows that is safe to broadcast with any join key.
FEW_ROWS = 500_000

TILE_ROWS = 256

# Comparing a row with this many others is cheaper than shuffling its ids uncompressed.
GROUP_ROWS = 64

# Caps the size of the broadcast hot key list. Any key beyond the cap accounts for under 1/20,000
# of the work and is joined unsalted.
MAX_HOT_KEYS = 20_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has few rows per key.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning, which fails whenever the dimension was just
    aggregated by the same key. Prefixing the join key with its hash ensures both. It also lets the
    sort compare numbers instead of strings with long common prefixes. The hash appears only in the
    join condition: as a column, it would add eight incompressible bytes to every shuffled row.

    ``how`` is left, inner, semi or anti.
    """
    if len(set(on) - {"_salt"}) > 1 and not is_small_table(dimension):
        dimension = dimension.hint("merge")
    return _routed_join(facts, dimension, on, how, nulls_match)


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` that salts each hot key in proportion to its row count.

    Hot keys are estimated with an extra scan of ``like``, a table with a key distribution similar
    to that of ``facts`` (by default, ``facts`` itself). The estimate affects only partitioning,
    never the join result.

    Spark cannot push filters down past the salting, so filter ``facts`` beforehand.
    """
    like = facts if like is None else like
    if how in ("inner", "semi"):
        for name in on:
            facts = facts.filter(F.col(name).isNotNull())
    size_bytes = _source_size_bytes(like)
    if how == "inner" and size_bytes >= TINY_TABLE_BYTES:
        # Repeated ids compress well, so Spark may see facts as the smaller side and broadcast them.
        if _source_size_bytes(dimension) > min(size_bytes, SMALL_TABLE_BYTES):
            dimension = dimension.hint("merge")
    if size_bytes < SMALL_TABLE_BYTES:
        return lookup(facts, dimension, on, how)
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    max_salts = F.lit(SALTS_PER_PARTITION * get_shuffle_partitions(like.sparkSession))
    num_salts = F.least(
        F.ceil(F.count("*") / fraction / ROWS_PER_SALT), max_salts
    ).alias("_salts")
    sampled = like.sample(fraction, seed=0).select(F.xxhash64(*on).alias("_hash"))
    hot_keys, metrics = materialize_and_measure(
        _top_hot_keys(sampled.groupBy("_hash").agg(num_salts), F.col("_salts")),
        keys=F.count("*"),
    )
    if not metrics["keys"]:
        return lookup(facts, dimension, on, how)
    # Salting by input partition id distributes even identical rows and is stable on task retry.
    salt = F.spark_partition_id() % F.coalesce("_salts", F.lit(1))
    salted = _join_hot_keys(facts, hot_keys, on).withColumn("_salt", salt)
    replicated = _join_hot_keys(dimension, hot_keys, on).withColumn(
        "_salt", _explode_salts("_salts")
    )
    return lookup(
        salted.drop("_salts"), replicated.drop("_salts"), [*on, "_salt"], how
    ).drop("_salt")


def sparse_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a narrow ``dimension`` that usually has few rows, such as a list of conflicts.

    The dimension is materialized and counted first, so that its actual size determines whether
    ``facts`` is shuffled.
    """
    materialized, metrics = materialize_and_measure(dimension, size=F.count("*"))
    if metrics["size"] <= FEW_ROWS:
        return _routed_join(facts, materialized, on, how, nulls_match)
    if nulls_match:
        return lookup(facts, materialized, on, how, nulls_match)
    return salted_lookup(facts, materialized, on, how)


def pack_by_quarter(
    tables: Sequence[DataFrame], on: Sequence[str], day: str
) -> DataFrame:
    """Pack tables with at most one row per key and ``day`` for a ``daily_lookup``.

    The result has one row per key and quarter, with a map from day to values for each table.
    """
    entries = {}
    for i, table in enumerate(tables):
        values = F.struct(*(name for name in table.columns if name not in (*on, day)))
        name = f"_days_{i}"
        entries[name] = table.dropna(subset=[*on, day]).select(
            *on, _quarter(day), F.struct(day, values.alias("values")).alias(name)
        )
    union = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    maps = (F.map_from_entries(F.collect_list(name)).alias(name) for name in entries)
    return functools.reduce(union, entries.values()).groupBy(*on, "_quarter").agg(*maps)


def daily_lookup(
    facts: DataFrame,
    packed: DataFrame,
    on: Sequence[str],
    day: str,
    pattern: str = "{}",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``pack_by_quarter`` values for each fact's key and day, named using ``pattern``.

    Joining on the day would scatter a key's facts across all tasks. Joining on the quarter keeps
    them co-located, so ids and descriptions that repeat across days compress in the shuffle.
    """
    like = (facts if like is None else like).select(*on, _quarter(day))
    joined = salted_lookup(
        facts.select("*", _quarter(day)), packed, [*on, "_quarter"], like=like
    )
    maps = [field for field in packed.schema if field.name not in (*on, "_quarter")]
    value_cols = (
        F.col(field.name)[name].alias(pattern.format(name))
        for field in maps
        for name in field.dataType.valueType.names
    )
    daily = joined.withColumns(
        {field.name: F.try_element_at(field.name, day) for field in maps}
    )
    return daily.select(
        day, *on, *(c for c in facts.columns if c not in (day, *on)), *value_cols
    )


def grouped_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    group_cols: Sequence[str],
    residual_cols: Sequence[str],
) -> DataFrame:
    """Inner join to a materialized ``dimension`` on ``group_cols`` and ``residual_cols``.

    Rows are partitioned by ``group_cols``, so repeated ids compress regardless of the task count.
    Groups with more than ``GROUP_ROWS`` dimension rows are partitioned by the full key instead.
    """
    aliases = {name: f"_rest_{i}" for i, name in enumerate(residual_cols)}
    sizes = dimension.groupBy(F.xxhash64(*group_cols).alias("_hash")).agg(
        F.count("*").alias("_rows")
    )
    hot_keys = _top_hot_keys(sizes, F.col("_rows") / GROUP_ROWS)
    salt = F.when(F.col("_rows").isNull(), 0).otherwise(
        _hash_salt("_rows", residual_cols)
    )

    def add_salt(rows: DataFrame) -> DataFrame:
        return (
            _join_hot_keys(rows, hot_keys, group_cols)
            .withColumn("_salt", salt)
            .drop("_rows")
        )

    salted_dimension = add_salt(dimension).withColumnsRenamed(aliases).hint("merge")
    joined = lookup(add_salt(facts), salted_dimension, [*group_cols, "_salt"], "inner")
    for name, alias in aliases.items():
        # Use between() because Spark would add a plain equality to the shuffle key.
        joined = joined.filter(F.col(name).between(F.col(alias), F.col(alias)))
    return joined.drop("_salt", *aliases.values())


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """An inner join in which both sides may have many distinct rows per key.

    A large key's matches are cut into a grid of tiles with about ``TILE_ROWS`` rows a side, and
    the tiles are shuffled independently. Every match lies in exactly one tile.
    """
    _require_same_types(left, right, on)
    key_hash = F.xxhash64(*on).alias("_hash")
    sides = left.select(key_hash, F.lit(True).alias("_left"))
    sides = sides.union(right.select(key_hash, F.lit(False)))
    grids = sides.groupBy("_hash").agg(
        F.greatest(F.ceil(F.count_if(F.col("_left")) / TILE_ROWS), F.lit(1)).alias(
            "_height"
        ),
        F.greatest(F.ceil(F.count_if(~F.col("_left")) / TILE_ROWS), F.lit(1)).alias(
            "_width"
        ),
    )
    grids = _top_hot_keys(grids, F.col("_height") * F.col("_width"))
    tile_key = [*on, "_row", "_column"]
    # Fix the partition count, because AQE would coalesce partitions based on their small input.
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def partition_by_tile(
        side: DataFrame, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        tiled = _join_hot_keys(side, grids, on).select(
            *side.columns, tile_row.alias("_row"), tile_column.alias("_column")
        )
        return tiled.repartition(num_partitions, *tile_key)

    left_tiles = partition_by_tile(
        left, _hash_salt("_height", left.columns), _explode_salts("_width")
    )
    right_tiles = partition_by_tile(
        right, _explode_salts("_height"), _hash_salt("_width", right.columns)
    )
    return left_tiles.join(right_tiles.hint("merge"), tile_key).drop("_row", "_column")


def tiled_pairs(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Self-join distinct ``rows`` by key, returning each unordered pair once, self-pairs included.

    Non-key columns are suffixed ``_1`` for the lesser row and ``_2`` for the greater. Each key's
    rows are collected into buckets of about ``TILE_ROWS``. Pairs within a bucket are generated
    locally. Only a hot key's buckets are shuffled again, over the upper triangle of its tile grid.
    """
    value_cols = [name for name in rows.columns if name not in on]
    grouped = rows.groupBy(F.xxhash64(*on).alias("_hash"))
    hot_keys = _top_hot_keys(
        grouped.agg(F.ceil(F.count("*") / TILE_ROWS).alias("_lists")), F.col("_lists")
    )
    # Fix the partition count, because AQE would coalesce partitions based on their small input.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    buckets = (
        _join_hot_keys(rows, hot_keys, on)
        .withColumn("_list", _hash_salt("_lists", value_cols))
        .repartition(num_partitions, *on, "_list")
        .groupBy(*on, "_list", "_lists")
        .agg(F.collect_list(F.struct(*value_cols)).alias("_rows"))
    )
    tail = F.slice("_rows", F.col("_at") + 1, F.size("_rows"))
    local_pairs = buckets.select(
        *on, "_rows", F.posexplode("_rows").alias("_at", "_one")
    )
    local_pairs = local_pairs.select(*on, "_one", F.explode(tail).alias("_other"))

    def partition_by_tile(condition: str, name: str) -> DataFrame:
        replicated = (
            buckets.filter("_lists > 1")
            .withColumn("_met", _explode_salts("_lists"))
            .filter(condition)
        )
        tile = F.sort_array(F.array("_list", "_met")).alias("_tile")
        tiled = replicated.select(*on, tile, F.col("_rows").alias(name))
        return tiled.repartition(num_partitions, *on, "_tile")

    tiles = partition_by_tile("_list < _met", "_one").join(
        partition_by_tile("_list > _met", "_other").hint("merge"), [*on, "_tile"]
    )
    cross_pairs = tiles.withColumn("_one", F.explode("_one")).select(
        *on, "_one", F.explode("_other")
    )
    sides = {1: F.least("_one", "_other"), 2: F.greatest("_one", "_other")}
    ordered = local_pairs.union(cross_pairs).withColumns(
        {f"_{side}": row for side, row in sides.items()}
    )
    return ordered.select(
        *on,
        *(
            F.col(f"_{side}.{c}").alias(f"{c}_{side}")
            for side in sides
            for c in value_cols
        ),
    )


def as_of_lookup(
    facts: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    fact_day: str,
    history_day: str,
    period: Period,
) -> DataFrame:
    """Join each fact dated in ``period`` to the latest ``history`` row on or before its day.

    ``history`` has one row per key and day. Each row is forward-filled until the next one, which
    reduces the join to a ``salted_lookup`` and avoids sorting a hot key's facts in one task.
    ``facts`` should be a materialized table.
    """
    next_day = F.lead(history_day).over(Window.partitionBy(*on).orderBy(history_day))
    intervals = history.filter(F.col(history_day) <= period.last).withColumns(
        {
            "_from": F.greatest(history_day, F.lit(period.first)),
            "_until": F.coalesce(F.date_sub(next_day, 1), F.lit(period.last)),
        }
    )
    daily = intervals.filter(F.col("_from") <= F.col("_until")).select(
        *history.columns, F.explode(F.sequence("_from", "_until")).alias(fact_day)
    )
    return salted_lookup(facts, daily, [*on, fact_day])


def flag_hot_keys(
    rows: DataFrame, on: Sequence[str], threshold: int, name: str
) -> DataFrame:
    """Add a ``name`` flag for the top ``MAX_HOT_KEYS`` keys with more than ``threshold`` rows."""
    sizes = rows.groupBy(F.xxhash64(*on).alias("_hash")).agg(
        (F.count("*") / threshold).alias(name)
    )
    flagged = _join_hot_keys(rows, _top_hot_keys(sizes, F.col(name)), on)
    return flagged.withColumn(name, F.col(name).isNotNull())


def is_small_table(rows: DataFrame) -> bool:
    """Return whether the source files are small enough to fit in memory, however compressed."""
    return _source_size_bytes(rows) < TINY_TABLE_BYTES


def _routed_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    _require_same_types(facts, dimension, on)
    fact_keys = [f"`{name}`" for name in on]
    dim_keys = [f"_key_{i}" for i in range(len(on))]
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"xxhash64({', '.join(fact_keys)}) = xxhash64({', '.join(dim_keys)})",
        *(
            f"{fact_key} {equality_op} {dim_key}"
            for fact_key, dim_key in zip(fact_keys, dim_keys)
        ),
    ]
    dimension = dimension.withColumnsRenamed(dict(zip(on, dim_keys)))
    joined = facts.join(dimension, F.expr(" AND ".join(conditions)), how)
    leading = [] if nulls_match else list(on)
    return joined.select(
        *leading, *(c for c in joined.columns if c not in (*leading, *dim_keys))
    )


def _require_same_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    """Raise if join key types differ: equal values would hash differently and silently not match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[name] != right_types[name] for name in on):
        raise TypeError(f"the two sides differ in the types of {list(on)}")


def _quarter(day: str) -> Column:
    return F.trunc(day, "quarter").alias("_quarter")


def _top_hot_keys(keys: DataFrame, pieces: Column) -> DataFrame:
    return keys.filter(pieces > 1).orderBy(pieces.desc(), "_hash").limit(MAX_HOT_KEYS)


def _join_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    hashed = rows.withColumn("_hash", F.xxhash64(*on))
    return hashed.join(F.broadcast(hot_keys), "_hash", "left").drop("_hash")


def _hash_salt(count: str, columns: Sequence[str]) -> Column:
    # Derive the salt from the row's content so that partitioning is deterministic on task retry.
    return F.pmod(F.xxhash64(*columns), F.coalesce(count, F.lit(1)))


def _explode_salts(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(count, F.lit(1)) - 1))


def _source_size_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``rows``."""
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(tables.apply(i).stats().sizeInBytes())) for i in range(tables.size())
    )
