"""Near-duplicate vectors by product quantisation.

Unit vectors are filed in inverted lists, under their nearest coarse centroid,
and what is left after subtracting it is coded in subspaces with one byte each.
A vector looks for neighbours in its own list and in those whose border is near.
Of two neighbours in different cells, one is at most half their distance along
the border's normal away from that border, so a narrow margin finds nearly all
of them from one side or the other.

Only codes and one-byte-a-dimension queries travel to the probed lists. There,
table lookups give the distance to each coded vector; with the known coding
errors they never dismiss a neighbour. Full vectors follow only where something
was found, and cosines are then computed exactly, in double precision.

Equal vectors are one node that counts for all of them. Lists are worked on in
blocks of bounded size, and each block reports link counts and a spanning
forest of its links, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.blocks import in_blocks
from matchlens.llm.graph import components
from matchlens.llm.storage import stored
from matchlens.sources.tables import table_path

SIMILARITY = 0.95
# Vectors that centroids and codes are fitted on at most (about; chosen by a hash).
SAMPLE = 20_000
VECTORS_PER_LIST = 200
# Coarse centroids at most. More lists come from dividing each by what is left of its vectors.
COARSE = 4096
DIVISIONS = 2048
SUBSPACES = 8
CODES = 256
FITTING_ROUNDS = 8
# Neighbours are found if their difference across a border is within this many standard
# deviations of a random difference of the largest length allowed.
DEVIATIONS = 3.0
# Members, and likewise queries, of a list that meet in one task.
BLOCK = 8192
QUERIES_AT_ONCE = 256
SEED = 11


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(FITTING_ROUNDS):
        nearest = _nearest(x, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    lengths = (centres**2).sum(axis=1)
    return np.concatenate([np.argmin(lengths - 2 * x[i:i + 2048] @ centres.T, axis=1)
                           for i in range(0, len(x), 2048)]) if len(x) else np.zeros(0, dtype=np.int64)


def _within(x: np.ndarray, centres: np.ndarray, margin: float) -> np.ndarray:
    """Whether each vector lies in each centre's cell or at most ``margin`` from its border."""
    squared = (centres**2).sum(axis=1) - 2 * x @ centres.T
    own = squared.argmin(axis=1)
    lengths = (centres**2).sum(axis=1)
    between = np.sqrt(np.maximum(lengths[own][:, None] + lengths - 2 * (centres @ centres.T)[own], 0))
    return squared - squared[np.arange(len(x)), own][:, None] <= 2 * margin * between + 1e-12


@dataclass
class Quantiser:
    """Centroids of the lists and, per subspace, the codebook of what they leave.

    List ``i * len(fine) + j`` holds the vectors nearest to coarse centroid i
    whose remainder is nearest to fine centroid j.
    """

    coarse: np.ndarray
    fine: np.ndarray
    books: list[np.ndarray]
    margin: float

    @classmethod
    def fit(cls, x: np.ndarray, vectors: int, radius: float) -> "Quantiser":
        """Fit on the sample ``x`` of ``vectors`` vectors, for neighbours within ``radius``."""
        rng = np.random.default_rng(SEED)
        lists = vectors // VECTORS_PER_LIST + 1
        coarse = _k_means(x, min(COARSE, lists), rng)
        rest = x - coarse[_nearest(x, coarse)]
        fine = _k_means(rest, min(DIVISIONS, -(-lists // COARSE)), rng)
        rest = rest - fine[_nearest(rest, fine)]
        books = [_k_means(part, CODES, rng) for part in np.array_split(rest, SUBSPACES, axis=1)]
        spread = np.cov(x.T).reshape(x.shape[1], -1) if len(x) > 1 else np.eye(x.shape[1])
        dimensions = max(np.trace(spread) ** 2 / max((spread**2).sum(), 1e-30), 1.0)
        return cls(coarse, fine, books, min(DEVIATIONS / np.sqrt(dimensions), 1.0) * radius / 2)

    def centre(self, lists: np.ndarray) -> np.ndarray:
        return self.coarse[lists // len(self.fine)] + self.fine[lists % len(self.fine)]

    def home(self, x: np.ndarray) -> np.ndarray:
        """The list that each vector is filed in."""
        coarse = _nearest(x, self.coarse)
        return coarse * len(self.fine) + _nearest(x - self.coarse[coarse], self.fine)

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's position and a list it looks into, its own included."""
        rows, coarse = np.nonzero(_within(x, self.coarse, self.margin))
        if len(self.fine) == 1:
            return rows, coarse
        # Here only the visitor's side of a border is probed, so the margin is twice as wide.
        parts = [np.nonzero(_within(x[rows[i:i + 2048]] - self.coarse[coarse[i:i + 2048]], self.fine, 2 * self.margin))
                 for i in range(0, len(rows), 2048)]
        place = np.concatenate([i * 2048 + p for i, (p, _) in enumerate(parts)])
        return rows[place], coarse[place] * len(self.fine) + np.concatenate([f for _, f in parts])

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the remainders and the length of each coding error."""
        parts = np.array_split(rest, SUBSPACES, axis=1)
        codes = np.stack([_nearest(part, book) for part, book in zip(parts, self.books)], axis=1)
        error = sum(((part - book[code]) ** 2).sum(axis=1) for part, book, code in zip(parts, self.books, codes.T))
        return codes.astype(np.uint8), np.sqrt(error).astype(np.float32)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance from each uncoded remainder to each coded one, by table lookups."""
        squared = np.zeros((len(rest), len(codes)), dtype=np.float32)
        for part, book, code in zip(np.array_split(rest, SUBSPACES, axis=1), self.books, codes.T):
            table = (part**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * part @ book.T
            squared += table.astype(np.float32)[:, code]
        return np.sqrt(np.maximum(squared, 0))


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; dividing by the largest component first keeps all squares finite."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Packed:
    """Vectors stored as the bytes of their components, missing trailing ones being zero."""

    kind: str
    width: int = 0

    def pack(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector with a digest of its direction; both null where it has none."""
        for batch in batches:
            vectors, contents = [], []
            for values in batch["embedding"]:
                x = np.array([] if values is None else values, dtype=self.kind)
                fine = np.isfinite(x).all() and x.any()
                vectors.append(x.tobytes() if fine else None)
                contents.append(xxhash.xxh3_128_digest(
                    _unit(np.trim_zeros(x, "b").astype(np.float64)[None]).tobytes()) if fine else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": vectors, "content": contents})

    def units(self, vectors: pd.Series) -> np.ndarray:
        joined = b"".join(v.ljust(self.width, b"\0") for v in vectors)
        return _unit(np.frombuffer(joined, dtype=self.kind).reshape(len(vectors), -1).astype(np.float64))


def _bytes_of_rows(*parts: np.ndarray) -> np.ndarray:
    """One byte string per row of the arrays, side by side."""
    joined = np.hstack([np.ascontiguousarray(p).view(np.uint8).reshape(len(p), -1) for p in parts])
    rows = np.empty(len(joined), dtype=object)
    rows[:] = [row.tobytes() for row in joined]
    return rows


def _rows_of_bytes(rows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), -1)


def _file(shared, packed: Packed):
    """mapInPandas function: each vector as a coded member of its list and as a query of each probed one."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        quantiser = shared.value
        for batch in batches:
            node, x = batch["node"].to_numpy(), packed.units(batch["vector"])
            home = quantiser.home(x)
            codes, error = quantiser.encode(x - quantiser.centre(home))
            yield pd.DataFrame({"list": home, "member": True, "node": node, "data": _bytes_of_rows(error[:, None], codes)})
            scale = np.abs(x).max(axis=1, keepdims=True) / 127
            short = np.round(x / scale).astype(np.int8)
            lost = np.linalg.norm(x - short * scale, axis=1, keepdims=True)
            data = _bytes_of_rows(np.hstack([scale, lost]).astype(np.float32), short)
            rows, lists = quantiser.probes(x)
            yield pd.DataFrame({"list": lists, "member": False, "node": node[rows], "data": data[rows]})

    return file


def _count_filed(shared, packed: Packed):
    """mapInPandas function: how many members and queries each list gets from a batch."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = packed.units(batch["vector"])
            for member, lists in ((True, shared.value.home(x)), (False, shared.value.probes(x)[1])):
                lists, n = np.unique(lists, return_counts=True)
                yield pd.DataFrame({"list": lists, "member": member, "n": n})

    return count


def _look_up(shared, radius: float):
    """applyInPandas function: the queries that may have a neighbour in the block, and the members that may be one."""

    def look_up(block: pd.DataFrame) -> pd.DataFrame:
        quantiser, here = shared.value, int(block["list"].iloc[0])
        members, queries = block[block["member"]].sort_values("node"), block[~block["member"]]
        if members.empty or queries.empty:
            return block.iloc[:0][["list", "member", "node"]]
        coded, short = _rows_of_bytes(members["data"]), _rows_of_bytes(queries["data"])
        error, codes = coded[:, :4].copy().view(np.float32)[:, 0], coded[:, 4:]
        scale, lost = short[:, :8].copy().view(np.float32).T
        x = short[:, 8:].copy().view(np.int8) * scale[:, None] - quantiser.centre(np.array([here]))
        member_ids, query_ids = members["node"].to_numpy(), queries["node"].to_numpy()
        itself = np.minimum(np.searchsorted(member_ids, query_ids), len(member_ids) - 1)
        met, meets = np.zeros(len(members), dtype=bool), np.zeros(len(queries), dtype=bool)
        for start in range(0, len(x), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            near = quantiser.distances(x[some], codes) <= radius + 1e-3 + error + lost[some, None]
            same = np.flatnonzero(member_ids[itself[some]] == query_ids[some])
            near[same, itself[some][same]] = False
            met |= near.any(axis=0)
            meets[some] = near.any(axis=1)
        return pd.DataFrame({"list": here, "member": np.repeat([True, False], [met.sum(), meets.sum()]),
                             "node": np.concatenate([member_ids[met], query_ids[meets]])})

    return look_up


def _forest(links: Iterator[tuple[int, np.ndarray]], nodes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what all given (position, linked positions) connect."""
    group = np.arange(len(nodes))
    kept = []
    for i, linked in links:
        apart = linked[group[linked] != group[i]]
        for other, first in zip(*np.unique(group[apart], return_index=True)):
            kept.append((nodes[i], nodes[apart[first]]))
            group[group == other] = group[i]
    return kept


def _compare(packed: Packed, similarity: float):
    """applyInPandas function: exact links of a block as counts per node and a forest.

    Two nodes of different lists can meet twice, each as the other's visitor.
    A query therefore counts its links for itself, and for the member only if
    that one does not visit the query's own list.
    """

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        members, queries = block[block["member"]], block[~block["member"]].sort_values("home")
        if members.empty or queries.empty:
            return pd.DataFrame({"node": [], "other": [], "n": []}).astype("int64")
        y, x = packed.units(members["vector"]), packed.units(queries["vector"])
        member_ids, query_ids, homes = members["node"].to_numpy(), queries["node"].to_numpy(), queries["home"].to_numpy()
        member_copies, query_copies = (side["copies"].to_numpy().astype(np.float64) for side in (members, queries))
        visited = [set(lists) for lists in members["visits"]]
        nodes, place = np.unique(np.concatenate([query_ids, member_ids]), return_inverse=True)
        counts = np.zeros(len(nodes))
        away: dict[int, np.ndarray] = {}

        def links() -> Iterator[tuple[int, np.ndarray]]:
            for start in range(0, len(x), QUERIES_AT_ONCE):
                some = slice(start, start + QUERIES_AT_ONCE)
                linked = (x[some] @ y.T >= similarity) & (query_ids[some, None] != member_ids)
                np.add.at(counts, place[:len(x)][some], linked @ member_copies)
                for home in np.unique(homes[some]):
                    if home not in away:
                        away[home] = np.array([home not in lists for lists in visited])
                    if away[home].any():
                        mine = homes[some] == home
                        np.add.at(counts, place[len(x):], away[home] * (query_copies[some][mine] @ linked[mine]))
                for i in np.flatnonzero(linked.any(axis=1)):
                    yield place[start + i], place[len(x) + np.flatnonzero(linked[i])]

        kept = np.array(_forest(links(), nodes), dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"node": np.concatenate([nodes, kept[:, 0]]), "other": np.concatenate([nodes, kept[:, 1]]),
                             "n": np.concatenate([counts, np.zeros(len(kept))]).astype(np.int64)})

    return compare


def near_vectors(spark: SparkSession, vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of vectors linked by cosine: vec_id, n_links, component_id (least id reachable), kept.

    Null, empty and zero vectors and those with a null or non-finite component
    are alone, as are rows without an id. An id with several vectors has a row
    for each and is reached through any of them. Missing trailing components of a
    shorter vector count as zero. A row repeated with the same id and vector
    counts once. An empty table gives no rows. Further columns are ignored.
    """
    radius = float(np.sqrt(2 - 2 * similarity))
    kind = "float" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "double"
    packed = Packed("<f4" if kind == "float" else "<f8")
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{kind}>")) \
        .mapInPandas(packed.pack, "vec_id long, vector binary, content binary")
    ids = stored(spark, given.select("vec_id", "content"), "vector_digests")
    unnamed = ids.where(F.col("vec_id").isNull()).select("vec_id", F.lit(None).cast("binary").alias("content"))
    ids = ids.where(F.col("vec_id").isNotNull()).distinct()
    copies = ids.where(F.col("content").isNotNull()).groupBy("content").agg(F.count(F.lit(1)).alias("copies"))
    nodes = stored(spark, given.where(F.col("vec_id").isNotNull() & F.col("content").isNotNull()).groupBy("content")
                   .agg(F.min("vec_id").alias("node"), F.first("vector").alias("vector")).join(copies, "content"), "vector_nodes")
    total, width, least = nodes.agg(F.count(F.lit(1)), F.max(F.octet_length("vector")), F.min("node")).first()
    if not total:
        return ids.unionByName(unnamed).select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    packed = Packed(packed.kind, width)
    draw = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) / 1_000_000
    sample = nodes.where((draw <= SAMPLE / total) | (F.col("node") == least)).select("vector").toArrow().to_pandas()
    shared = spark.sparkContext.broadcast(Quantiser.fit(packed.units(sample["vector"]), total, radius))

    vectors_of = nodes.select("node", "vector")
    filed = in_blocks(spark, vectors_of.mapInPandas(_file(shared, packed), "list long, member boolean, node long, data binary"),
                      vectors_of.mapInPandas(_count_filed(shared, packed), "list long, member boolean, n long"), BLOCK)
    near = stored(spark, filed.groupBy("list", "part", "query_part").applyInPandas(
        _look_up(shared, radius), "list long, member boolean, node long").distinct(), "vectors_to_compare")
    places = near.groupBy("node").agg(
        F.coalesce(F.max(F.when(F.col("member"), F.col("list"))), F.lit(-1)).alias("home"),
        F.collect_set(F.when(~F.col("member"), F.col("list"))).alias("visits"))
    meeting = in_blocks(spark, near, near.groupBy("list", "member").agg(F.count(F.lit(1)).alias("n")), BLOCK) \
        .join(nodes.select("node", "copies", "vector").join(places, "node"), "node")
    found = stored(spark, meeting.groupBy("list", "part", "query_part").applyInPandas(
        _compare(packed, similarity), "node long, other long, n long"), "vector_links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = components(spark, found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = nodes.select("content", "node", "copies").join(counts, "node", "left") \
        .join(groups.withColumnRenamed("id", "node"), "node", "left") \
        .select("content", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return ids.unionByName(unnamed).join(linked, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``embeddings`` whose cosine is at least 0.95."""
    return near_vectors(spark, spark.read.parquet(table_path(data_dir, "embeddings")))
