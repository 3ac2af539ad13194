"""Embedding near-duplicates: all pairs of vectors above a cosine, by dual
traversal of cover trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.components import connected_components
from transitlake.session import job_folder, ship_package

MIN_COSINE = 0.98
BLOCK_ROWS = 8192
"""About so many vectors share one tree; larger labels have several trees."""

_DIRECTIONS = 20  # at most 2^20 cells a label; more vectors split their cell at random
_SLACK = 1e-9  # for rounding, on the side of looking closer


def _distance(dots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * dots, 0))


class CoverTree:
    """Nested nets of unit vectors.  A node's children cover its points with half
    its radius and stand further apart than that; a leaf is one point.  ``radius``
    is the distance of the farthest point that a node covers."""

    def __init__(self, x: np.ndarray):
        self.x, self.centre, self.radius, self.children = x, [0], [0.0], [None]
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, points = todo.pop()
            if len(points) == 1:
                continue
            far = self.radius[node] = float(_distance(x[points] @ x[self.centre[node]]).max())
            parts = self._net(points, far / 2) if far > _SLACK else [points[i : i + 1] for i in range(len(points))]
            self.children[node] = np.arange(len(self.centre), len(self.centre) + len(parts))
            for part in parts:
                todo.append((len(self.centre), part))
                self.centre.append(part[0]), self.radius.append(0.0), self.children.append(None)
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)

    def _net(self, points: np.ndarray, reach: float) -> list[np.ndarray]:
        """Parts of ``points``, each within ``reach`` of its first one."""
        parts = []
        while len(points):
            some = self.x[points[:512]]
            near = _distance(some @ some.T) <= reach
            free, chosen = np.ones(len(some), bool), []
            for i in range(len(some)):
                if free[i]:
                    chosen.append(i)
                    free &= ~near[i]
            gap = _distance(self.x[points] @ some[chosen].T)
            owner = np.where(gap.min(axis=1) <= reach, gap.argmin(axis=1), -1)
            owner[chosen] = np.arange(len(chosen))
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(len(chosen) + 1))
            for k, i in enumerate(chosen):
                part = points[order[cuts[k] : cuts[k + 1]]]
                parts.append(np.append(points[i], part[part != points[i]]))
            points = points[owner < 0]
        return parts

    def below(self, node: int) -> np.ndarray:
        return np.array([node]) if self.children[node] is None else self.children[node]


def linked_pairs(a: CoverTree, b: CoverTree, min_cosine: float):
    """Yields arrays of rows of ``a`` and ``b`` that are linked, each pair once.

    Both trees are walked down together.  A pair of nodes whose centres are
    further apart than both radii and the threshold can't hold a link and is
    dropped with all below it.
    """
    reach = float(_distance(np.array(min_cosine)))
    todo = [(0, 0)]
    while todo:
        i, j = todo.pop()
        right = b.below(j)
        leaf_b = np.array([b.children[n] is None for n in right])
        y = b.x[b.centre[right]].T
        left_all = a.below(i)
        for at in range(0, len(left_all), 512):
            left = left_all[at : at + 512]
            dots = a.x[a.centre[left]] @ y
            near = _distance(dots) <= a.radius[left][:, None] + b.radius[right][None, :] + reach + _SLACK
            leaves = np.array([a.children[n] is None for n in left])[:, None] & leaf_b[None, :]
            r, c = np.nonzero(leaves & (dots >= min_cosine))
            if len(r):
                yield a.centre[left[r]], b.centre[right[c]]
            r, c = np.nonzero(near & ~leaves)
            todo += zip(left[r].tolist(), right[c].tolist())


class Sets:
    """Disjoint sets of row numbers, united many at a time."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def find(self, x: np.ndarray) -> np.ndarray:
        while True:
            up = self.up[x]
            if (up == x).all():
                return x
            x = up

    def unite(self, x: np.ndarray, y: np.ndarray) -> None:
        while True:
            x, y = self.find(x), self.find(y)
            on = x != y
            if not on.any():
                return
            x, y = x[on], y[on]
            np.minimum.at(self.up, np.maximum(x, y), np.minimum(x, y))


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _spread(t: pa.Table) -> pa.Table:
    """Centre and radius of a block, for pruning pairs of blocks."""
    x = _vectors(t["v"])
    mean = x.mean(axis=0)
    radius = float(np.sqrt(((x - mean) ** 2).sum(axis=1)).max())
    return pa.table({**{k: t[k][:1] for k in ("label", "size", "cell", "part")}, "centre": pa.array([mean.tolist()]), "radius": [radius]})


def embedding_groups(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings``.

    Two vectors link if their labels are equal and not null and their cosine, in
    double precision, is at least ``min_cosine``.  ``n_links`` counts the vectors
    linked directly, ``component_id`` is the smallest vec_id reachable over links,
    the own included, and the vector of that id is ``kept``.  Vectors that are
    null, empty or zero, or hold a null or non-finite component, link with
    nothing; so do vectors of different length.  Repeated rows link like any
    others; other columns are ignored; no rows give no rows.

    Equal vectors are one point.  The points of a label are cut into blocks by the
    signs of fixed random directions, so that a block's points lie together; each
    pair of blocks that could hold a link is one group for Spark.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    folder = job_folder(spark, "embeddings")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = embeddings.select(F.col("vec_id").cast("bigint"), "label", F.col("embedding").cast("array<double>").alias("v"))
    usable = rows.where(F.col("label").isNotNull() & ~F.exists("v", bad) & F.exists("v", lambda x: x != 0))
    classes = usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def signs(batches):
        for b in batches:
            if b.num_rows:
                v = b["v"]
                widths = v.value_lengths().to_numpy()
                code = np.zeros(b.num_rows, np.int64)
                for width in np.unique(widths):
                    at = np.flatnonzero(widths == width)
                    x = v.take(pa.array(at)).flatten().to_numpy().reshape(len(at), width)
                    side = np.random.default_rng(0).standard_normal((width, _DIRECTIONS))
                    code[at] = ((x / np.abs(x).max(axis=1, keepdims=True)) @ side > 0) @ (1 << np.arange(_DIRECTIONS))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(code)], [*b.schema.names, "code"])

    classes.mapInArrow(signs, f"label {dict(rows.dtypes)['label']}, v array<double>, id bigint, copies bigint, code bigint").withColumn(
        "size", F.size("v")).write.parquet(f"{folder}/classes")
    points = spark.read.parquet(f"{folder}/classes")
    label = ["label", "size"]
    bits = F.greatest(F.ceil(F.log2(F.count("*") / BLOCK_ROWS)), F.lit(0)).cast("int")
    celled = points.join(points.groupBy(label).agg(bits.alias("bits")), label).withColumn(
        "cell", F.expr("code % shiftleft(1L, bits)"))
    parts = F.ceil(F.count("*") / BLOCK_ROWS)
    block = [*label, "cell", "part"]
    placed = celled.join(celled.groupBy(*label, "cell").agg(parts.alias("parts")), [*label, "cell"]).select(
        "id", "copies", "v", *label, "cell", F.expr("pmod(xxhash64(id), parts)").alias("part"))

    kinds = {k: t for k, t in placed.dtypes}
    spreads = placed.select(*block, "v").groupBy(block).applyInArrow(
        _spread, ", ".join(f"{k} {kinds[k]}" for k in block) + ", centre array<double>, radius double")
    spreads.write.parquet(f"{folder}/blocks")
    one = spark.read.parquet(f"{folder}/blocks")
    other = one.select(*label, *[F.col(k).alias(f"{k}2") for k in ("cell", "part", "centre", "radius")])
    reach = float(_distance(np.array(min_cosine)))
    gap = F.sqrt(F.aggregate(F.zip_with("centre", "centre2", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    pairs = (one.join(other, label).where(F.struct("cell", "part") <= F.struct("cell2", "part2"))
             .where(gap <= F.col("radius") + F.col("radius2") + reach + _SLACK)
             .select(*label, F.xxhash64("cell", "part", "cell2", "part2").alias("pair"),
                     F.explode(F.array_distinct(F.array(F.struct("cell", "part"), F.struct(F.col("cell2").alias("cell"), F.col("part2").alias("part"))))).alias("b"))
             .select(*label, "pair", "b.*"))

    def match(t: pa.Table) -> pa.Table:
        side = t["cell"].to_numpy() * (1 << 32) + t["part"].to_numpy()
        order = np.argsort(side, kind="stable")
        ids, copies, x = t["id"].to_numpy()[order], t["copies"].to_numpy()[order], _vectors(t["v"])[order]
        cut = int(np.searchsorted(side[order], side[order][-1]))  # 0: a block with itself
        sets, links = Sets(len(ids)), np.zeros(len(ids), np.int64)
        second = CoverTree(x[cut:])
        for i, j in linked_pairs(CoverTree(x[:cut]) if cut else second, second, min_cosine):
            j = j + cut
            on = i != j
            i, j = i[on], j[on]
            np.add.at(links, i, copies[j])
            if cut:
                np.add.at(links, j, copies[i])
            sets.unite(i, j)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        root = sets.find(np.arange(len(ids)))
        np.minimum.at(least, root, ids)
        on = links > 0
        return pa.table({"id": ids[on], "links": links[on], "near": least[root][on]})

    placed.join(pairs, block).select("pair", "id", "copies", "v", *block).groupBy("pair", *label).applyInArrow(
        match, "id bigint, links bigint, near bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "id")
    judged = (points.select("label", "v", "id", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(components, "id", "left")
              .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return rows.join(judged, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
