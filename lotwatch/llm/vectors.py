"""Near-duplicate vectors by cosine, with random hyperplanes and an exact check.

The signs of a vector's products with random hyperplanes give it a bucket in each of several
tables. Vectors that share a bucket are compared exactly, many at a time by one matrix product, and
a pair is counted in the first table where it meets only, so no list of pairs is ever written:
a task returns each vector's number of links and one link towards its component. Equal vectors are
compared as one. The number of hyperplanes follows the number of vectors, which keeps buckets
small, and the number of tables follows from the wanted recall.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.components import connected_components
from lotwatch.llm.hashing import mix, runs
from lotwatch.sources.tables import read_table

LEAST_COSINE = 0.95
# Chance that a pair of exactly the least cosine meets in some table; nearer pairs have more.
RECALL = 0.99

BUCKET = 64
# Vectors that one comparison holds; larger buckets are compared block by block.
BLOCK = 2000
GROUP = 8000


def vector_components(vectors: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """Per row: vec_id, n_links (other rows linked directly), component_id and kept.

    Rows link when the cosine of ``embedding`` in double precision is ``least_cosine`` or more.
    component_id is the smallest vec_id reachable over links, the row's own included, and kept says that it is
    the row's own. A vector that is null, empty or zero, or has a null or non-finite component, links
    with nothing, and so do vectors of different lengths. Repeated rows count as rows of their own. Other
    columns are not read.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("node"))
    classes = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
        .checkpoint()
    )
    bits = max(4, math.ceil(math.log2(max(classes.count(), 1) / BUCKET + 1)))
    meet = (1 - math.acos(least_cosine) / math.pi) ** bits
    tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))

    # Vectors travel as they are stored, often in single precision, and are compared in double precision.
    stored = "f4" if vectors.select("embedding").dtypes[0][1] == "array<float>" else "f8"
    placed = classes.select("node", "copies", "embedding").mapInArrow(
        lambda batches: (_place(batch, bits, tables, stored) for batch in batches),
        "node long, copies long, vector binary, buckets array<long>",
    )
    met = placed.select("node", "copies", "vector", "buckets", F.posexplode("buckets").alias("table", "bucket"))
    # A table needs the buckets of those before it only, to tell which pairs have met.
    met = met.withColumn("buckets", F.slice("buckets", F.lit(1), F.col("table")))
    crowded = met.groupBy("table", "bucket").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    groups = max(1, classes.count() * tables // GROUP)
    found = (
        met.join(crowded, ["table", "bucket"], "left")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("pair", F.struct(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))
        .withColumn("block", F.xxhash64("bucket", "pair"))
        .withColumn(
            "group", F.when(F.col("count").isNull(), F.pmod(F.xxhash64("bucket"), F.lit(groups))).otherwise(F.col("block"))
        )
        .select("group", "table", "block", "own", F.expr("pair.a <> pair.b").alias("cross"), "node", "copies", "vector", "buckets")
        .groupBy("table", "group")
        .applyInArrow(lambda group: _compare(group, least_cosine, stored), "node long, links long, root long")
        .checkpoint()
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = members.join(classes.select("node", "first_id"), "node")
    linked = linked.join(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    known = (
        classes.select("node", "first_id", "copies")
        .join(links, "node", "left")
        .join(linked.select("node", "component_id"), "node", "left")
        .select(
            "node",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    return (
        rows.select("vec_id", "node")
        .join(known, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def run_vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the embeddings table."""
    return vector_components(read_table(spark, tables_dir, "embeddings"))


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows in double precision and of length one."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _place(batch: pa.RecordBatch, bits: int, tables: int, stored: str) -> pa.RecordBatch:
    """Vectors as ``stored`` with their bucket in every table; the hyperplanes follow from the vector length alone."""
    column = batch.column("embedding")
    sizes = np.diff(column.offsets.to_numpy())
    values, starts = column.values.to_numpy(), column.offsets.to_numpy()[:-1]
    buckets, vectors = np.zeros((len(batch), tables), np.uint64), [b""] * len(batch)
    for size in np.unique(sizes):
        mine = np.flatnonzero(sizes == size)
        x = values[starts[mine][:, None] + np.arange(size)]
        planes = np.random.RandomState(int(size)).standard_normal((int(size), bits * tables))
        signs = (_unit(x) @ planes > 0).reshape(len(mine), tables, bits)
        number = (signs * (1 << np.arange(bits, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
        buckets[mine] = mix(mix(number ^ mix(np.array([size], np.uint64))) + np.arange(tables, dtype=np.uint64))
        for k, row in zip(mine, x.astype(stored)):
            vectors[k] = row.tobytes()
    offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("node"),
            batch.column("copies"),
            pa.array(vectors, pa.binary()),
            pa.ListArray.from_arrays(offsets, pa.array(buckets.view(np.int64).ravel())),
        ],
        ["node", "copies", "vector", "buckets"],
    )


def _compare(group: pa.Table, least_cosine: float, stored: str) -> pa.Table:
    """Links within each block: their number per vector, and the smallest vector each is connected with."""
    group = group.combine_chunks()
    block, own, node, copies = (group.column(c).to_numpy() for c in ("block", "own", "node", "copies"))
    cross = group.column("cross").to_numpy()
    table = group.column("table")[0].as_py()
    buckets = np.stack(group.column("buckets").to_numpy()).reshape(len(block), table)
    vectors = group.column("vector")
    order = np.argsort(block, kind="stable")
    out = []
    for _, low, high in runs(block[order]):
        if high - low < 2:
            continue
        at = order[low:high]
        x = _unit(np.stack([np.frombuffer(vectors[int(k)].as_buffer(), stored) for k in at]))
        near = x @ x.T >= least_cosine
        np.fill_diagonal(near, False)
        if cross[at[0]]:
            near &= own[at][:, None] != own[at]
        a, b = np.nonzero(near)
        for earlier in buckets[at].T:
            new = earlier[a] != earlier[b]
            a, b = a[new], b[new]
        if not len(a):
            continue
        root = node[at].copy()
        while True:
            before = root.copy()
            np.minimum.at(root, a, before[b])
            if (root == before).all():
                break
        links = np.zeros(len(at), np.int64)
        np.add.at(links, a, copies[at[b]])
        some = links > 0
        out.append((node[at][some], links[some], root[some]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(["node", "links", "root"], columns)))
