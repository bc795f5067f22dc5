"""Skew-tolerant joins and per-group window operations.

Most races have about twenty entrants, but an open event can have a third of all rows. A window
function would sort that race in a single task. ``Groups`` measures group sizes first, uses plain
windows for the small groups and range-partitions the large ones. Results are exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lag,
    lit,
    median,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lapcast.session import checkpoint, get_max_group_rows

Order = Sequence[Column | str]
GroupTransform = Callable[[DataFrame, "Groups"], DataFrame]

ROWS_PER_TASK = 250_000

# Maximum number of keys to inline in a query plan as literals.
_MAX_LISTED_KEYS = 2000
_MAX_SLICES = 20_000
_MAX_BROADCAST_ROWS = 100_000
_SLICE_COLUMNS = ("_slice", "_row", "_first_row", "_carry")
_WIDENED_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
}


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table so that adaptive query execution can split a hot key of ``rows``.

    Spark splits a skewed join only if both sides come straight from a shuffle and nothing later
    reuses its partitioning. That does not hold when a side was just grouped by the same keys.
    Adding the keys' hash as an extra join key gives the join its own partitioning. Spark still
    decides whether to broadcast, based on the lookup's file or shuffle size.
    """
    left, right = (
        side.withColumn("_key_hash", _key_hash(side, keys)) for side in (rows, lookup)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def join_shuffled(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two large tables like ``join_lookup``, but force a sort-merge join.

    Spark would otherwise broadcast a side whose files are small. That collects the whole table on
    the driver, at several times its stored size, only to avoid a shuffle that is hardly larger.
    """
    return join_lookup(rows, other.hint("merge"), keys, how)


def join_broadcast_if_small(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a checkpointed lookup, broadcasting it when small to avoid shuffling ``rows``.

    The lookup is counted first. If it is too large to broadcast, the shuffle join is checkpointed
    instead, so that the result is cheap to read again either way.
    """
    if lookup.count() <= _MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return checkpoint(join_lookup(rows, lookup, keys, how))


def make_race_filter(races: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the given races.

    A short list of races becomes a predicate that can be pushed down to Parquet scans. A long one
    becomes a semi join.
    """
    races = races.select("race_id").dropna().distinct()
    race_ids = [row.race_id for row in races.take(_MAX_LISTED_KEYS + 1)]
    if len(race_ids) <= _MAX_LISTED_KEYS:
        predicate = _is_in("race_id", race_ids)
        return lambda rows: rows.where(predicate)
    races = checkpoint(races)
    return lambda rows: join_lookup(rows, races, ["race_id"], "left_semi").select(
        rows.columns
    )


@dataclass(frozen=True)
class Groups:
    """Per-group operations. Create with ``measure``, which picks the execution strategy.

    This base class uses window functions, which are suitable as long as each group fits in a task.
    ``n_small_rows`` is the measured number of rows in such groups.
    """

    keys: tuple[str, ...]
    n_small_rows: int = field(default=0, kw_only=True)

    @staticmethod
    def measure(rows: DataFrame, *keys: str) -> Groups:
        """Detect groups too large for one task and return a suitable strategy.

        The result can be reused for any table with similar or smaller group sizes. It only
        affects the execution plan, never the output.
        """
        max_rows = get_max_group_rows(rows.sparkSession)
        key_hash = f"xxhash64({', '.join(keys)})"
        sizes = rows.groupBy(expr(key_hash).alias("hash")).agg(count("*").alias("size"))
        # Collapse all small groups into one row with a null hash, which sorts first.
        large_hash = when(col("size") > max_rows, col("hash")).alias("hash")
        merged = sizes.groupBy(large_hash).agg(F.sum("size").alias("size"))
        collected = merged.orderBy("hash").take(_MAX_LISTED_KEYS + 2)
        large_groups = [row for row in collected if row.hash is not None]
        n_small_rows = sum(row.size for row in collected if row.hash is None)
        if not large_groups:
            return Groups(keys, n_small_rows=n_small_rows)
        if len(large_groups) > _MAX_LISTED_KEYS:
            return HybridGroups(keys, _MAX_SLICES, lit(True))
        n_slices = min(
            math.ceil(sum(row.size for row in large_groups) / max_rows), _MAX_SLICES
        )
        is_large = _is_in(key_hash, [row.hash for row in large_groups])
        return HybridGroups(keys, n_slices, is_large, n_small_rows=n_small_rows)

    @staticmethod
    def sliced(rows: DataFrame, *keys: str) -> Groups:
        """Force range partitioning, for checkpointed rows in a few groups of unbounded size."""
        spark = rows.sparkSession
        n_slices = min(math.ceil(rows.count() / get_max_group_rows(spark)), _MAX_SLICES)
        return RangePartitionedGroups(
            keys, max(n_slices, spark.sparkContext.defaultParallelism)
        )

    def within(self, *keys: str) -> Groups:
        """Return a copy with additional grouping keys."""
        return replace(self, keys=self.keys + keys)

    def apply(
        self, rows: DataFrame, step: GroupTransform, cheap_to_reread: bool = False
    ) -> DataFrame:
        """Run several operations as one ``step``, so that large groups are split off only once.

        The split reads the rows twice, so it checkpoints them first unless ``cheap_to_reread``.
        """
        return step(rows, self)

    def settled(self, rows: DataFrame) -> DataFrame:
        """Repartition or checkpoint the rows for the next iteration over subgroups."""
        return rows.repartition(*self.keys)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate the rows using a shuffle that the next operation can reuse.

        A task keeps its rows in memory for this and for each later sort, so the partition count
        scales with the row count.
        """
        if self.n_small_rows <= ROWS_PER_TASK:
            return self.settled(rows).distinct()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(math.ceil(self.n_small_rows / ROWS_PER_TASK), parallelism)
        return rows.repartition(min(n_partitions, _MAX_SLICES), *self.keys).distinct()

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add a column for each aggregate, computed over the row's whole group."""
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def with_running_sums(
        self, rows: DataFrame, order: Order, **values: Column
    ) -> DataFrame:
        """Add the per-group running sum of each non-null value, including the current row."""
        window = self._ordered(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )

    def with_row_number(self, rows: DataFrame, order: Order, name: str) -> DataFrame:
        """Add a 1-based row number within each group, as a bigint."""
        return rows.withColumn(
            name, F.row_number().over(self._ordered(order)).cast("bigint")
        )

    def with_position(
        self, rows: DataFrame, order: Order, name: str = "position"
    ) -> DataFrame:
        """Add a 1-based row number within each group, as an int to match the ranking schemas."""
        return self.with_row_number(rows, order, name).withColumn(
            name, col(name).cast("int")
        )

    def with_lowest(
        self, rows: DataFrame, lot: str, tiebreakers: Order, n: str, name: str
    ) -> DataFrame:
        """Flag each group's ``n`` rows with the lowest ``lot``. ``n`` must be constant per group.

        ``lot`` is a uniformly distributed 64-bit sort key. Rows where it is null get a null flag.
        """
        numbered = self.with_row_number(rows, [asc_nulls_last(lot), *tiebreakers], name)
        return numbered.withColumn(
            name, when(col(lot).isNotNull(), col(name) <= col(n))
        )

    def with_previous(
        self, rows: DataFrame, order: Order, column: str, *names: str
    ) -> DataFrame:
        """Add ``column`` lagged by one row, two rows and so on, under the given names."""
        window = self._ordered(order)
        return rows.withColumns(
            {
                name: lag(column, offset).over(window)
                for offset, name in enumerate(names, 1)
            }
        )

    def with_medians(
        self, rows: DataFrame, values: Column, width: int, name: str
    ) -> DataFrame:
        """Add an array of the group's exact element-wise medians of the array ``values``.

        Nulls are ignored, and an even count gives the mean of the two middle values.
        """
        window = Window.partitionBy(*self.keys)
        medians = [median(get(values, i)).over(window) for i in range(width)]
        return rows.withColumn(name, array(*medians))

    def _ordered(self, order: Order) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order)


@dataclass(frozen=True)
class RangePartitionedGroups(Groups):
    """Per-group operations that never require a whole group to fit in one task.

    Ordered operations range-partition the rows, compute within each partition, and add the offset
    from preceding partitions. Rows are read more than once, so each operation takes and returns
    rows that derive from a checkpoint without a shuffle.
    """

    n_slices: int

    def settled(self, rows: DataFrame) -> DataFrame:
        return checkpoint(rows)

    def distinct(self, rows: DataFrame) -> DataFrame:
        n_partitions = max(
            self.n_slices, rows.sparkSession.sparkContext.defaultParallelism
        )
        return checkpoint(rows.repartition(n_partitions, *rows.columns).distinct())

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        totals = self._grouped(rows).agg(_as_struct(aggregates).alias("_totals"))
        unpacked = {name: col("_totals")[name] for name in aggregates}
        return self._with_summary(rows, totals).withColumns(unpacked).drop("_totals")

    def with_running_sums(
        self, rows: DataFrame, order: Order, **values: Column
    ) -> DataFrame:
        partitioned = self._with_carry(self._sliced(rows, order), values)
        summed = Groups((*self.keys, "_slice")).with_running_sums(
            partitioned, ["_row"], **values
        )
        totals = {name: col("_carry")[name] + col(name) for name in values}
        return checkpoint(summed.withColumns(totals).drop(*_SLICE_COLUMNS))

    def with_row_number(self, rows: DataFrame, order: Order, name: str) -> DataFrame:
        partitioned = self._with_carry(self._sliced(rows, order), {"n_rows": lit(1)})
        row_number = col("_carry.n_rows") + col("_row") - col("_first_row") + 1
        return partitioned.withColumn(name, row_number).drop(*_SLICE_COLUMNS)

    def with_lowest(
        self, rows: DataFrame, lot: str, tiebreakers: Order, n: str, name: str
    ) -> DataFrame:
        # Bucket the sort keys by their leading bits, and sort only the bucket with the n-th key.
        rows = rows.withColumn(
            "_range", shiftright(lot, 64 - self.n_slices.bit_length())
        )
        counts = rows.dropna(subset=lot).groupBy(*self.keys, n, "_range").count()
        n_preceding = F.sum("count").over(self._ordered(["_range"])) - col("count")
        buckets = counts.withColumn("_left", col(n) - n_preceding).where("_left > 0")
        cutoff = self._grouped(buckets).agg(
            expr("max(_range) _last"), expr("min(_left) _left")
        )
        rows = self._with_summary(rows, cutoff)

        is_boundary = expr("(_range = _last) IS TRUE")
        boundary = checkpoint(rows.where(is_boundary))
        by_rank = Groups.measure(boundary, *self.keys).with_row_number(
            boundary, [lot, *tiebreakers], name
        )
        by_rank = checkpoint(by_rank.withColumn(name, col(name) <= col("_left")))
        is_below_cutoff = when(col(lot).isNotNull(), expr("(_range < _last) IS TRUE"))
        by_bucket = rows.where(~is_boundary).withColumn(name, is_below_cutoff)
        return by_bucket.unionByName(by_rank).drop("_range", "_last", "_left")

    def with_previous(
        self, rows: DataFrame, order: Order, column: str, *names: str
    ) -> DataFrame:
        numbered = self.with_row_number(rows, order, "_number").withColumn(
            "_group", self._group()
        )
        rows = numbered
        for offset, name in enumerate(names, 1):
            lagged = numbered.select(
                "_group",
                (col("_number") + offset).alias("_number"),
                col(column).alias(name),
            )
            rows = rows.join(lagged, ["_group", "_number"], "left")
        return checkpoint(rows.drop("_group", "_number"))

    def with_medians(
        self, rows: DataFrame, values: Column, width: int, name: str
    ) -> DataFrame:
        exploded = rows.select(*self.keys, posexplode(values).alias("_slot", "_value"))
        counts = checkpoint(
            exploded.where(col("_value").isNotNull()).groupBy(exploded.columns).count()
        )
        by_index = self.within("_slot")
        counts = by_index.with_running_sums(counts, ["_value"], _so_far=col("count"))
        counts = by_index.with_totals(counts, _all=F.sum("count"))

        lower = F.min(when(2 * col("_so_far") >= col("_all"), col("_value")))
        upper = F.min(when(2 * col("_so_far") > col("_all"), col("_value")))
        medians = counts.groupBy(*by_index.keys).agg(
            (lower / 2 + upper / 2).alias("_median")
        )
        pivoted = [F.max(when(col("_slot") == i, col("_median"))) for i in range(width)]
        return self._with_summary(
            rows, self._grouped(medians).agg(array(*pivoted).alias(name))
        )

    def _sliced(self, rows: DataFrame, order: Order) -> DataFrame:
        """Range-partition and sort, adding partition id ``_slice`` and sequential ``_row`` ids."""
        # Adding a row id to the sort key lets even identical rows be split across partitions.
        row_id = monotonically_increasing_id()
        sort_key = [*self.keys, *order, "_row"]
        partitioned = rows.withColumn("_row", row_id).repartitionByRange(
            self.n_slices, *sort_key
        )
        partitioned = partitioned.sortWithinPartitions(*sort_key)
        # The range boundaries are sampled. The checkpoint makes all readers see the same ones.
        return checkpoint(
            partitioned.withColumns({"_slice": spark_partition_id(), "_row": row_id})
        )

    def _with_carry(
        self, partitioned: DataFrame, values: dict[str, Column]
    ) -> DataFrame:
        """Add the group's ``_first_row`` per partition and its prior-partition sums, ``_carry``."""
        subgroups = self.within("_slice")
        sums = [F.sum(value).alias(name) for name, value in values.items()]
        subtotals = partitioned.groupBy(*subgroups.keys).agg(
            F.min("_row").alias("_first_row"), *sums
        )
        preceding = self._ordered(["_slice"]).rowsBetween(Window.unboundedPreceding, -1)
        offsets = {
            name: coalesce(F.sum(name).over(preceding), lit(0)) for name in values
        }
        summary = subtotals.select(
            subgroups._group(), "_first_row", _as_struct(offsets).alias("_carry")
        )
        return subgroups._with_summary(partitioned, summary)

    def _with_summary(self, rows: DataFrame, summary: DataFrame) -> DataFrame:
        rows = rows.withColumn("_group", self._group())
        return join_broadcast_if_small(rows, checkpoint(summary), ["_group"]).drop(
            "_group"
        )

    def _grouped(self, rows: DataFrame) -> GroupedData:
        return rows.groupBy(self._group())

    def _group(self) -> Column:
        # A struct is a null-safe join key: unlike plain columns, its null fields still match.
        return struct(*self.keys).alias("_group")


@dataclass(frozen=True)
class HybridGroups(Groups):
    """Per-group operations using range partitioning where ``is_large`` holds, else windows."""

    n_slices: int
    is_large: Column

    def apply(
        self, rows: DataFrame, step: GroupTransform, cheap_to_reread: bool = False
    ) -> DataFrame:
        rows = rows if cheap_to_reread else checkpoint(rows)
        small = step(
            rows.where(~self.is_large),
            Groups(self.keys, n_small_rows=self.n_small_rows),
        )
        large = step(
            checkpoint(rows.where(self.is_large)),
            RangePartitionedGroups(self.keys, self.n_slices),
        )
        return small.unionByName(large)

    def settled(self, rows: DataFrame) -> DataFrame:
        return checkpoint(rows)

    def distinct(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        return self.apply(rows, lambda df, groups: groups.with_totals(df, **aggregates))

    def with_running_sums(
        self, rows: DataFrame, order: Order, **values: Column
    ) -> DataFrame:
        return self.apply(
            rows, lambda df, groups: groups.with_running_sums(df, order, **values)
        )

    def with_row_number(self, rows: DataFrame, order: Order, name: str) -> DataFrame:
        return self.apply(
            rows, lambda df, groups: groups.with_row_number(df, order, name)
        )

    def with_lowest(
        self, rows: DataFrame, lot: str, tiebreakers: Order, n: str, name: str
    ) -> DataFrame:
        return self.apply(
            rows, lambda df, groups: groups.with_lowest(df, lot, tiebreakers, n, name)
        )

    def with_previous(
        self, rows: DataFrame, order: Order, column: str, *names: str
    ) -> DataFrame:
        return self.apply(
            rows, lambda df, groups: groups.with_previous(df, order, column, *names)
        )

    def with_medians(
        self, rows: DataFrame, values: Column, width: int, name: str
    ) -> DataFrame:
        return self.apply(
            rows, lambda df, groups: groups.with_medians(df, values, width, name)
        )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Equal numbers hash differently across type widths, so upcast to the widest type first.
    dtypes = dict(rows.dtypes)
    return xxhash64(
        *[
            (
                col(key).cast(_WIDENED_TYPES[dtypes[key]])
                if dtypes[key] in _WIDENED_TYPES
                else key
            )
            for key in keys
        ]
    )


def _is_in(expression: str, values: list[int]) -> Column:
    # A SQL string reaches the JVM in one Py4J call; ``isin`` would make one call per value.
    literals = ", ".join(f"{value}L" for value in sorted(values))
    return expr(f"{expression} IN ({literals})") if values else lit(False)


def _as_struct(columns: dict[str, Column]) -> Column:
    return struct(*[column.alias(name) for name, column in columns.items()])
