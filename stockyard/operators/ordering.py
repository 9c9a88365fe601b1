"""Sorting, positions, paging and running totals without single-task windows.

A window with no ``partitionBy`` (or one keyed on a hot product) sends every
row through one task.  The helpers here range-partition on the full sort
order instead, so the sampler splits even one very hot key across tasks, and
then stitch the per-partition results together with a small table of
per-partition (or per-chunk) totals.  The range layout is frozen with a
reliable checkpoint so that a recomputed task after an executor loss sees the
same partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import checkpoint_dir


def freeze(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet in the shared checkpoint folder and read them back.

    Like a checkpoint, but compressed; later steps read only the columns they use, and the
    planner knows the size, so that a small table is broadcast.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based rank following ``order``, which must be total.

    Rows are range-partitioned on the order and sorted within partitions;
    the rank is the row's index within its partition plus the number of rows
    in earlier partitions (a table with one row per partition).
    """
    n = _partitions(df, partitions)
    ranged = freeze(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    tagged = (ranged.withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of this job: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return out.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop(
        "_part", "_mono", "_off")


def top_k(df: DataFrame, order: list[Column], k: int, offset: int = 0,
          name: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+k`` of ``df`` in ``order``, with their rank.

    Each task sends at most ``offset + k`` rows to the final merge, for any k,
    and only those rows are numbered together.
    """
    w = Window.orderBy(*order)
    ranked = df.orderBy(*order).limit(offset + k).withColumn(
        name, F.row_number().over(w).cast("long"))
    return ranked.filter(F.col(name) > offset)


def paginate(df: DataFrame, order: list[Column], page=1, page_size=10,
             name: str = "position") -> DataFrame:
    """One page of ``df`` in ``order``: page at least 1, size clamped to 1..100."""
    page, page_size = clamp_page(page, page_size)
    return top_k(df, order, page_size, offset=(page - 1) * page_size, name=name)


def sort_order(field: str | None, descending: bool, allowed: list[str], default: list[Column],
               tie: str = "id") -> list[Column]:
    """Sort on one allowed field, NULLs smallest, ties on ``tie`` the same way.

    An unknown field gives the default order.
    """
    if not field or field not in allowed:
        return default
    c, t = F.col(field), F.col(tie)
    if descending:
        return [c.desc_nulls_last(), t.desc_nulls_last()]
    return [c.asc_nulls_first(), t.asc_nulls_first()]


def parse_sort(spec: str | None) -> tuple[str | None, bool]:
    """'quantity' -> (quantity, desc); 'quantity asc' (any case) -> ascending."""
    if not spec:
        return None, True
    parts = spec.strip().split()
    if not parts:
        return None, True
    desc = not (len(parts) > 1 and parts[1].upper() == "ASC")
    return parts[0], desc


def clamp_page(page, page_size) -> tuple[int, int]:
    """Page at least 1; page size clamped to 1..100 (default 10)."""
    try:
        p = int(page)
    except (TypeError, ValueError):
        p = 1
    try:
        s = int(page_size)
    except (TypeError, ValueError):
        s = 10
    return max(1, p), min(100, max(1, s))


def running_balance(df: DataFrame, key: str, order: list[str | Column], qty: str | Column,
                    opening: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Per ``key``, in ``order``: ``stock_after`` (opening + running sum of qty)
    and ``floored_after`` (after every row, max(0, previous + qty)).

    ``order`` holds column names (ascending, NULLs first) or sort expressions.
    ``opening`` is an optional (key, opening) table; missing means 0.

    The floored value is P_i - min(0, min_{k<=i} P_k), where P is the raw
    running balance including the opening.  Both the running sum and the
    running minimum split over chunks: rows are range-partitioned on
    (key, order), each (partition, key) chunk computes its local sums, and a
    small per-chunk table supplies each chunk's starting balance and the
    minimum reached before it.  A key holding a third of all rows is spread
    over many chunks instead of one task.
    """
    n = _partitions(df, partitions)
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    ranged = freeze(df.repartitionByRange(n, F.col(key), *order)).withColumn(
        "_part", F.spark_partition_id())

    w_local = (Window.partitionBy("_part", key).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    q = F.coalesce((F.col(qty) if isinstance(qty, str) else qty).cast("long"), F.lit(0))
    local = (ranged.withColumn("_lp", F.sum(q).over(w_local))
             .withColumn("_lmin", F.min("_lp").over(w_local)))

    chunks = local.groupBy("_part", key).agg(F.sum(q).alias("_t"), F.min("_lp").alias("_m"))
    if opening is not None:
        chunks = chunks.join(opening.select(F.col(key), F.col("opening").cast("long").alias("_o")),
                             key, "left")
    else:
        chunks = chunks.withColumn("_o", F.lit(0).cast("long"))
    w_chunk = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks
              .withColumn("_start", F.coalesce(F.col("_o"), F.lit(0))
                          + F.coalesce(F.sum("_t").over(w_chunk), F.lit(0)))
              .withColumn("_prev_min", F.min(F.col("_start") + F.col("_m")).over(w_chunk))
              .select(F.col("_part").alias("_chunk"), F.col(key).alias("_key"), "_start",
                      "_prev_min"))

    # Null-safe, so that rows without a key keep their own balance.
    joined = local.join(chunks, (F.col("_part") == F.col("_chunk"))
                        & F.col(key).eqNullSafe(F.col("_key"))).drop("_chunk", "_key")
    after = F.col("_start") + F.col("_lp")
    run_min = F.least(F.coalesce(F.col("_prev_min"), F.col("_start") + F.col("_lmin")),
                      F.col("_start") + F.col("_lmin"))
    return (joined.withColumn("stock_after", after)
            .withColumn("floored_after", after - F.least(F.lit(0).cast("long"), run_min))
            .drop("_part", "_lp", "_lmin", "_start", "_prev_min"))


def carry_forward(df: DataFrame, key: str, order: list[Column], columns: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Replace each of ``columns`` by its last value that is not null, per ``key`` in ``order``.

    Like ``running_balance``, this works on range-partitioned chunks: each chunk
    fills its own rows, and a small table hands it the values that the chunks
    before it end with.  So even one very hot key is spread over many tasks.
    """
    ranged = freeze(df.repartitionByRange(_partitions(df, partitions), F.col(key), *order)).withColumn(
        "_part", F.spark_partition_id())
    so_far = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", F.row_number().over(Window.partitionBy("_part", key).orderBy(*order))
                          .alias("_row"),
                          *[F.last(c, ignorenulls=True).over(so_far).alias(f"_{c}") for c in columns])
    ends = local.groupBy("_part", key).agg(*[F.max_by(f"_{c}", "_row").alias(c) for c in columns])
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(F.col("_part").alias("_p"), F.col(key).alias("_k"), *[
        F.last(c, ignorenulls=True).over(earlier).alias(f"_from_{c}") for c in columns])
    joined = local.join(handed, (F.col("_part") == F.col("_p")) & F.col(key).eqNullSafe(F.col("_k")))
    return joined.select(*[F.coalesce(f"_{c}", f"_from_{c}").alias(c) if c in columns else F.col(c)
                           for c in df.columns])
