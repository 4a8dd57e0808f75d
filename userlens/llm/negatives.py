"""Hard negatives for training embeddings: rows of other labels almost as close to an anchor as rows of its own.

Scores are exact inner products of whole numbers, found without multiplying.  For
every eight dimensions of an anchor, a table holds the sums of all 256 subsets.
Candidates are cut into bit planes: for each bit of the numbers, one byte tells in
which of eight dimensions it is set.  A plane's bytes look up their sums, and from
the highest plane down the total is doubled before the next plane's sums are added.

All anchors meet all rows, but no pairs are formed.  Anchors are dealt into groups
and rows into slices; a task gets one group and one slice, reads the rows in
blocks, and keeps only the best few rows per anchor.  Rows of an anchor's own label
are scored first, for its positives.  Those say how close its negatives may be, and then
the rows of other labels are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userlens.session import work_dir

# A component counts as so many times its value, rounded down.
SCALE = 256
# A task holds about so many anchors, and gets at most about so many rows.
TASK_ANCHORS, TASK_ROWS = 4096, 1 << 20
# So many anchors and rows are scored at once: their scores fit a processor's cache.
BLOCK_ANCHORS, BLOCK_ROWS = 64, 2048
# Components beyond this are cut to it.
LARGEST = 2.0**52
NO_SCORE, NO_ID = -(2**63) + 1, 2**63 - 1


def whole_vectors(vectors: pa.ListArray) -> np.ndarray:
    """(row, dimension) of the scaled vectors; shorter ones end in zeros, and so does a last group of fewer than eight dimensions."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE).clip(-LARGEST, LARGEST)
    out = np.zeros((len(vectors), -(-int(lengths.max(initial=1)) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group of eight dimensions, subset, anchor): the sum over the dimensions whose bits are set in the subset's number."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), anchors.dtype)
    for k in range(8):
        sums = np.concatenate([sums, sums + groups[:, k:k + 1]], axis=1)
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """(bit, group of eight dimensions, row): bytes that tell in which dimensions a bit of the two's complement is set."""
    bits = int(np.abs(rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((rows >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(bits)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(anchor, row): all inner products.  Groups that only one side has count as zeros."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for k, plane in enumerate(planes[::-1]):
        for table, subset in zip(sums, plane):
            total += np.take(table, subset, axis=0)
        # The highest bit of the two's complement counts negative.
        total = -total if k == 0 else total
        if k < len(planes) - 1:
            total <<= 1
    return np.ascontiguousarray(total.T)


class Search:
    """The best rows of some anchors, kept while blocks of rows pass by.

    Each anchor has the same number of ranges [low, high]; for each range, the ``most`` rows with the highest
    scores in it are kept, of the anchor's own label or of all others.  Equal scores go by the smaller id.
    """

    def __init__(self, anchors: pa.Table, most: int, own_label: bool):
        anchors = anchors.sort_by("label")
        column = lambda name: anchors.column(name).combine_chunks()
        self.most, self.own_label = most, own_label
        self.ids, self.labels = (column(c).to_numpy() for c in ("id", "label"))
        self.vectors = whole_vectors(column("vector"))
        self.low, self.high = (column(c).flatten().to_numpy().reshape(len(self.ids), -1) for c in ("low", "high"))
        shape = (*self.low.shape, most)
        self.best, self.best_ids = np.full(shape, NO_SCORE), np.full(shape, NO_ID)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Looks at a block of rows, which are sorted by id."""
        planes = bit_planes(vectors)
        reach = vectors.shape[1] * float(np.abs(self.vectors).max(initial=0)) * 2.0**len(planes)
        for first in range(0, len(self.ids), BLOCK_ANCHORS):
            block = slice(first, first + BLOCK_ANCHORS)
            present = np.unique(self.labels[block])
            if self.own_label:
                wanted = np.flatnonzero(np.isin(labels, present))
            else:
                wanted = np.flatnonzero(labels != present[0]) if len(present) == 1 else np.arange(len(ids))
            if not len(wanted):
                continue
            anchors = self.vectors[block].astype(np.int32 if reach < 2**31 else np.int64)
            found = scores(subset_sums(anchors), planes[:, :, wanted])
            fits = (labels[wanted] == self.labels[block, None]) == self.own_label
            fits &= ids[wanted] != self.ids[block, None]
            for k in range(self.low.shape[1]):
                self._keep(first, k, found, fits, ids[wanted])

    def _keep(self, first: int, k: int, found: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Merges the scores of a block that fit into the best of range ``k``."""
        block = slice(first, first + len(found))
        least = np.maximum(self.low[block, k], self.best[block, k, -1])
        fits = fits & (found >= least[:, None]) & (found <= self.high[block, k, None])
        some = np.flatnonzero(fits.any(axis=1))
        if not len(some):
            return
        left = np.where(fits[some], found[some].astype(np.int64), NO_SCORE)
        at, rows = first + some, np.arange(len(some))
        new, new_ids = [self.best[at, k]], [self.best_ids[at, k]]
        for _ in range(self.most):
            highest = left.argmax(axis=1)
            score = left[rows, highest]
            new.append(score[:, None])
            new_ids.append(np.where(score > NO_SCORE, ids[highest], NO_ID)[:, None])
            left[rows, highest] = NO_SCORE
        new, new_ids = np.concatenate(new, axis=1), np.concatenate(new_ids, axis=1)
        order = np.lexsort((new_ids, -new), axis=1)[:, :self.most]
        self.best[at, k], self.best_ids[at, k] = (np.take_along_axis(a, order, axis=1) for a in (new, new_ids))

    def result(self) -> pa.RecordBatch:
        """(anchor, range, id, score) of the rows kept."""
        anchor, k, place = np.nonzero(self.best > NO_SCORE)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(k.astype(np.int32)), pa.array(self.best_ids[anchor, k, place]),
             pa.array(self.best[anchor, k, place])], ["anchor", "range", "id", "score"])


def _best_of_slice(most: int, own_label: bool):
    """The best rows of one slice for one group of anchors, which come first and alone have ranges."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, search = [], None
        for batch in batches:
            is_anchor = batch.column("low").is_valid()
            anchors.append(batch.filter(is_anchor))
            rows = batch.filter(pa.compute.invert(is_anchor))
            if not rows.num_rows:
                continue
            if search is None:
                found = pa.Table.from_batches(anchors)
                if not found.num_rows:
                    return
                search = Search(found, most, own_label)
            rows = rows.sort_by("id")
            for first in range(0, rows.num_rows, BLOCK_ROWS):
                block = rows.slice(first, BLOCK_ROWS)
                search.add(block.column("id").to_numpy(), block.column("label").to_numpy(), whole_vectors(block.column("vector")))
        if search:
            yield search.result()
    return best


def best_rows(anchors: DataFrame, rows: DataFrame, most: int, own_label: bool, groups: int, slices: int) -> DataFrame:
    """(anchor, range, id, score, rank): per anchor and range, the ``most`` best of ``rows`` (id, label, vector).

    ``anchors`` also has ``low`` and ``high``: the ends of its ranges of scores.
    """
    own = lambda number, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(number)).cast("int")
    each = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    anchors = anchors.withColumn("group", own(groups, "group")).withColumn("slice", each(slices))
    rows = (rows.select("*", *[F.lit(None).cast("array<long>").alias(c) for c in ("low", "high")])
            .withColumn("slice", own(slices, "slice")).withColumn("group", each(groups)))
    dealt = (anchors.unionByName(rows).withColumn("task", F.col("group") * slices + F.col("slice"))
             .repartitionById(groups * slices, "task").sortWithinPartitions(F.col("low").isNull()))
    found = (dealt.select("id", "label", "vector", "low", "high")
             .mapInArrow(_best_of_slice(most, own_label), "anchor long, range int, id long, score long"))
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Every row that ``is_anchor`` picks is paired with its ``positives`` best other rows of
    its label.  Each such pair gets the ``negatives`` best rows of other labels whose score lies between
    ``least_percent`` and ``most_percent`` of the positive's.  Equal scores go by the smaller id.

    ``id_col`` and ``label_col`` hold whole numbers.  Rows with a null in these columns, or with a component that is null or not
    finite, take no part.  Shorter vectors count as if they ended in zeros.  Of anchors that share an id, the least
    by label and vector counts; rows that share one are candidates each for itself.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    finite = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    as_read = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
               F.col(vector_col).alias("vector")]
    candidates = valid.select(*as_read)
    anchors = (valid.filter(is_anchor).select(*as_read).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.*"))
    n_rows, n_anchors = valid.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1))).first()
    groups = max(1, -(-n_anchors // TASK_ANCHORS))
    slices = max(-(-n_rows // TASK_ROWS), -(-rows.sparkSession.sparkContext.defaultParallelism // groups))

    work_dir(rows.sparkSession)
    anywhere = [F.array(F.lit(end).cast("long")).alias(c) for c, end in (("low", NO_SCORE + 1), ("high", 2**63 - 1))]
    near = best_rows(anchors.select("*", *anywhere), candidates, positives, True, groups, slices).select(
        "anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # Only scores of zero and more leave room between the two shares; a range with its high end below its low one holds nothing.
    share = lambda percent, up: F.call_function("div", F.col("positive_score") * percent + up, F.lit(100))
    ends = F.struct("place", share(least_percent, 99).alias("low"), F.when(F.col("positive_score") >= 0, share(most_percent, 0)).alias("high"))
    end = lambda name, other: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.coalesce(
        F.get("ends", k)[name], F.lit(other).cast("long"))).alias(name)
    ranges = (near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(ends)).alias("ends"))
              .select("id", end("low", NO_ID), end("high", NO_SCORE)))
    hard = best_rows(anchors.join(ranges, "id"), candidates, negatives, False, groups, slices)
    return (hard.withColumn("place", F.col("range") + 1).join(near, ["anchor", "place"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
