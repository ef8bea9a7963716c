"""Exact top-k search by inner product in three phases with one uniform threshold.

The components are dealt to a few lists, each of which knows only its part of every score. First
each list names its best rows for a query; their whole scores give a cutoff that the answer cannot lie
below. A row that reaches the cutoff reaches ``cutoff / lists`` in at least one list, so the second phase
collects just those rows, and the third computes their whole scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomlens.llm.steps import settled
from roomlens.session import new_run_dir

LISTS = 4
QUERIES_IN_BLOCK = 1024
ROWS_IN_BLOCK = 4096
HELD = 1 << 23  # numbers of row vectors that a task holds while all queries pass
LOWEST = -(1 << 62)


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component.

    Rows with a null id, a null or empty vector, or a null or non-finite component are left out.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(F.coalesce(fine, F.lit(False)))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(number, lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(flat: np.ndarray, width: int) -> np.ndarray:
    """Floats where products stay exact in them, else integers."""
    m = np.asarray(flat, np.int64).reshape(-1, width)
    return m.astype(np.float64) if width * float(np.abs(m).max(initial=0)) ** 2 < 2 ** 53 else m


def _lists(width: int) -> list[slice]:
    edges = np.linspace(0, width, min(LISTS, width) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= floor)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _scored(q_ids, q, least, r_ids, r, k: int, use_cutoff: bool):
    """Query ids, row ids and whole scores of the rows that one list or more puts forward for a query: its own best, or all that reach the list's share of the cutoff."""
    parts = _lists(q.shape[1])
    local = [q[:, s] @ r[:, s].T for s in parts]
    shares = -(-least // len(parts))
    found = []
    for i, query in enumerate(q_ids):
        if use_cutoff:
            near = np.flatnonzero(np.any([p[i] >= shares[i] for p in local], axis=0))
        else:
            near = np.unique(np.concatenate([_best(p[i], r_ids, k + 1) for p in local]))  # one more, as the query itself may be among them
        near = near[r_ids[near] != query]
        if len(near):
            scores = r[near] @ q[i] if len(near) < len(r) // 4 else (r @ q[i])[near]
            top = _best(scores, r_ids[near], k)  # copies of one vector tie: the k with the smallest ids are enough
            found.append((np.full(len(top), query), r_ids[near][top], scores[top].astype(np.int64)))
    return found


def _by_width(batch: pa.RecordBatch):
    """The rows of a batch and their vectors as a matrix, for each length of vector."""
    widths = pc.list_value_length(batch.column("vector")).to_numpy()
    for width in np.unique(widths):
        rows = batch.filter(pa.array(widths == width))
        yield int(width), rows, _matrix(rows.column("vector").flatten().to_numpy(), int(width))


def _portions(batches):
    """Batches put together until they hold about ``HELD`` numbers."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("vector").flatten())
        if size >= HELD:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _search(rows: DataFrame, queries: str, k: int, use_cutoff: bool) -> DataFrame:
    """The ``k`` best rows of each task's portions for every query of the table at ``queries``, whose blocks pass the rows where these are."""
    def score(batches):
        store, base = fs.FileSystem.from_uri(queries)
        files = sorted(f.path for f in store.get_file_info(fs.FileSelector(base)) if f.path.endswith(".parquet"))
        for portion in _portions(batches):
            held = {width: (part.column("vec_id").to_numpy(), m) for width, part, m in _by_width(portion)}
            for path in files:
                with store.open_input_file(path) as file:
                    for asked in pq.ParquetFile(file).iter_batches(QUERIES_IN_BLOCK):
                        for width, part, q in _by_width(asked):
                            r_ids, r = held.get(width, ((), None))
                            found = []
                            for at in range(0, len(r_ids), ROWS_IN_BLOCK):
                                found += _scored(part.column("vec_id").to_numpy(), q, part.column("cutoff").to_numpy(), r_ids[at: at + ROWS_IN_BLOCK], r[at: at + ROWS_IN_BLOCK], k, use_cutoff)
                            if found:
                                query, row, value = map(np.concatenate, zip(*found))
                                order = np.lexsort((row, -value, query))
                                query = query[order]
                                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                                yield pa.RecordBatch.from_arrays([pa.array(query[best]), pa.array(row[order][best]), pa.array(value[order][best])], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(score, "query_id long, vec_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(table: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``queries`` its ``k`` best rows of ``table`` but itself: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have ``vec_id`` and ``embedding``. Only vectors of the same length are compared. A query with fewer
    candidates gets them all. Repeated rows of an id are collapsed when they are equal and else compete.
    The rows are dealt out once. The queries lie in the cluster's shared folder, and each task reads them block by
    block, so it holds a portion of the rows and one block of queries.
    """
    spark = table.sparkSession
    rows = whole_vectors(table, scale).repartition(2 * spark.sparkContext.defaultParallelism, "vec_id").distinct()
    asked = settled(whole_vectors(queries, scale).distinct())
    places = [new_run_dir(spark, "queries") for _ in range(2)]
    asked.withColumn("cutoff", F.lit(LOWEST)).write.parquet(places[0])
    first = _top(_search(rows, places[0], k, False).distinct(), k)
    # A query with fewer than k rows so far has no cutoff: everything may belong to its answer.
    cutoff = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    marked = asked.join(cutoff, F.col("vec_id") == F.col("query_id"), "left")
    marked.select("vec_id", "vector", F.coalesce("cutoff", F.lit(LOWEST)).alias("cutoff")).write.parquet(places[1])
    return _top(_search(rows, places[1], k, True), k).select("query_id", "rank", "vec_id", "score")
