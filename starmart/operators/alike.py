"""The products most alike by their buyers, compared block by block.

Two products of a customer who has bought thousands are a pair, so all pairs
are far more than all purchases.  They never become rows: products are dealt
into blocks, each pair of blocks goes to one task with its lists of buyers,
and the task counts common buyers in arrays and returns only the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Purchases in one block; a task holds two blocks.
BLOCK_BUYS = 15_000_000
MIN_BLOCKS = 6
# Purchases in common that are looked at in one go.
STEP = 2_000_000


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + length[i] - 1`` for every i, one after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + length, length)


def _best(found: list[tuple], limit: int, products: int) -> tuple[tuple, np.ndarray]:
    """The ``limit`` most alike of each product among ``found``, and the likeness that another has to exceed."""
    x, y, both, likeness = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((y, -likeness, x))
    x = x[order]
    place = np.arange(len(x)) - np.searchsorted(x, x)
    bar = np.zeros(products)
    bar[x[place == limit - 1]] = likeness[order][place == limit - 1]
    kept = order[place < limit]
    return (x[place < limit], y[kept], both[kept], likeness[kept]), bar


def most_alike(rows: pa.Table, limit: int, step: int = STEP) -> pa.Table:
    """For each product with ``side`` 0, the ``limit`` most alike among those with ``side`` 1.

    Each row has the product's customers but for the busiest one, ``busy``,
    which is 1 if that one bought it too, and its number of buyers.
    """
    sides = [rows.filter(pc.equal(rows["side"], s)).sort_by("ProductKey") for s in (0, 1)]
    key, buyers, busy, size, customer = zip(*[
        (*[t[c].to_numpy() for c in ("ProductKey", "buyers", "busy")], pc.list_value_length(t["customers"]).to_numpy().astype(np.int64),
         pc.list_flatten(t["customers"]).to_numpy()) for t in sides])
    none = np.zeros(0, np.int64)
    best, bar, waiting, n_waiting = (none, none, none, np.zeros(0)), np.zeros(len(key[0])), [], 0
    if len(key[0]) and len(key[1]):
        # Products of side 0 by customer.
        order = np.argsort(customer[0], kind="stable")
        product = np.repeat(np.arange(len(key[0])), size[0])[order]
        known, first, times = np.unique(customer[0][order], return_index=True, return_counts=True)
        place = np.minimum(np.searchsorted(known, customer[1]), len(known) - 1)
        times = np.where(known[place] == customer[1], times[place], 0)
        first = first[place]
        work, ends = np.cumsum(times), np.cumsum(size[1])
        done, start = 0, 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(work[ends - 1], done + step, side="right")))
            low, high = ends[start] - size[1][start], ends[stop - 1]
            if stop == start + 1:
                common = np.zeros(len(key[0]), np.int64)
                for part in np.array_split(np.arange(low, high), (work[high - 1] - done) // step + 1):
                    common += np.bincount(product[_ranges(first[part], times[part])], minlength=len(common))
                x = np.flatnonzero(common)
                common, y = common[x], np.full(len(x), start)
            else:
                other = np.repeat(np.repeat(np.arange(start, stop), size[1][start:stop]), times[low:high])
                pairs = np.sort((other << 32) | product[_ranges(first[low:high], times[low:high])])
                at = np.flatnonzero(np.diff(pairs, prepend=-1))
                common = np.diff(at, append=len(pairs))
                x, y = pairs[at] & 0xFFFFFFFF, pairs[at] >> 32
            both = common + busy[0][x] * busy[1][y]
            likeness = both / (buyers[0][x] + buyers[1][y] - both)
            # Others come in ascending order, so one that is only as alike as the last of the best comes after it.
            keep = (both >= 2) & (likeness > bar[x]) & (key[0][x] != key[1][y])
            waiting.append((x[keep], y[keep], both[keep], likeness[keep]))
            n_waiting += int(keep.sum())
            done, start = work[high - 1], stop
            if n_waiting > max(step, len(best[0])) or start == len(ends):
                best, bar = _best([best, *waiting], limit, len(key[0]))
                waiting, n_waiting = [], 0
    return pa.table({"ProductKey": pa.array(key[0][best[0]], pa.int64()), "other": pa.array(key[1][best[1]], pa.int64()),
                     "both": pa.array(best[2], pa.int64()), "likeness": pa.array(best[3], pa.float64())})


def alike_by_buyers(lists: DataFrame, buys: int, limit: int) -> DataFrame:
    """(ProductKey, position, other, both, likeness) of the ``limit`` products most alike to each.

    ``lists`` has the columns that ``most_alike`` names but for ``side``, and
    ``buys`` is the number of purchases in it.
    """
    blocks = max(MIN_BLOCKS, -(-buys // BLOCK_BUYS))
    block, other = F.pmod("ProductKey", F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    dealt = lists.select("*", block.alias("_block"), other)
    tasks = (F.col("_block") * blocks + F.col("_other"), F.col("_other") * blocks + F.col("_block"))
    sides = [dealt.select(task.cast("long").alias("task"), F.lit(side).alias("side"), *lists.columns) for side, task in enumerate(tasks)]
    found = sides[0].unionByName(sides[1]).groupBy("task").applyInArrow(
        lambda rows: most_alike(rows, limit), "ProductKey long, other long, both long, likeness double")
    order = Window.partitionBy("ProductKey").orderBy(F.desc("likeness"), "other")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= limit)
