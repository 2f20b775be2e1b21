"""Merkle manifests for datasets: a root hash that commits to every row, with an inclusion proof for any row.

The rows of each group, ordered by id, form the leaves of a tree. Each parent is the SHA-256 of the hex digests of
``arity`` consecutive children; the last parent on a level may have fewer, even just one. Levels are added until one node
remains, the group's *subroot*. The subroots, ordered by group, form the leaves of the top tree.

Proofs use the Octopus algorithm (Aumasson and Endignoux, 2017). Adjacent leaves share most of their authentication
paths, so leaves are split into partitions (the ``part`` column). Each partition lists the few nodes it cannot compute,
fetches them in one join, computes the internal nodes once, and expands them into per-leaf proofs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, MapType, StructType, TimestampType

from queuecast.llm.frames import quoted, scratch_work
from queuecast.llm.positions import with_position
from queuecast.llm.sieves import BloomFilteredTable
from queuecast.llm.texts import list_array, counts_to_offsets
from queuecast.operators.joins import lookup_join
from queuecast.session import ship_package
from queuecast.storage.folders import delete_staged, stage, stage_measuring

TOP_TREE = -1
#: Approximate number of consecutive leaves whose nodes or proofs a task holds at a time. Does not affect results.
LEAVES_PER_PART = 1024

#: ``size`` is the number of nodes on that level of that tree.
_NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int64(),
        "level": pa.int32(),
        "index": pa.int64(),
        "size": pa.int64(),
        "digest": pa.string(),
    }
)
_REQUIRED_NODE_SCHEMA = pa.schema(
    {"part": pa.int64(), "tree": pa.int64(), "level": pa.int32(), "index": pa.int64()}
)
#: One level of a proof: the concatenated digests of the siblings before and after the node on the path.
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_PROOF_SCHEMA = pa.schema(
    {
        "leaf": pa.string(),
        "subroot": pa.string(),
        "root": pa.string(),
        "proof": pa.list_(_PROOF_STEP_TYPE),
    }
)


@dataclass(frozen=True)
class Manifest:
    """The materialised Merkle trees of a dataset. ``root`` is None if the dataset is empty.

    Attributes:
        fields: The columns hashed into each row's leaf, in order.
        leaves: One record per row, with a ``row`` struct of retained columns, the ``leaf`` digest and its position.
        nodes: The ``digest`` at each ``tree``, ``level`` and ``index``. Leaves are level 0.
    """

    root: str | None
    trees: int
    arity: int
    id_column: str
    fields: list[str]
    leaves: DataFrame
    nodes: DataFrame

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The summary is written last, so a partial write cannot be loaded."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")
        summary = [
            F.lit(self.root).cast("string"),
            *map(F.lit, (self.trees, self.arity, self.id_column, self.fields)),
        ]
        one_row = self.leaves.sparkSession.range(1, numPartitions=1)
        one_row.select(summary).toDF(
            "root", "trees", "arity", "id_column", "fields"
        ).write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        summary, leaves, nodes = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("summary", "leaves", "nodes")
        )
        return cls(*summary.first(), leaves, nodes)


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields as strings, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    texts = [
        (F.col(quoted(field)) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    group_column: str = "lang",
    id_column: str = "doc_id",
    keep: Sequence[str] = (),
    arity: int = 2,
    part_leaves: int = LEAVES_PER_PART,
) -> Manifest:
    """Hash the ``fields`` of every row and build the Merkle trees. Only digests, ids and ``keep`` columns are shuffled.

    Every row becomes a leaf, including duplicates. Null groups sort first, null ids sort last, and ties on id are broken
    by leaf digest. Sorting and hashing are distributed across all tasks, regardless of the size or number of groups.

    Raises:
        ValueError: If a field has a nested or time-zone-aware timestamp type. Its string form would be ambiguous or
            depend on the session time zone, so convert it first with ``to_json`` or ``unix_micros``.
    """
    if not 2 <= arity <= part_leaves:
        raise ValueError(
            "A node needs at least two children, and a part must hold all children of one"
        )
    for field in df.select(*map(quoted, fields)).schema:
        if isinstance(field.dataType, (ArrayType, MapType, StructType, TimestampType)):
            raise ValueError(
                f"Field {field.name} of type {field.dataType.simpleString()} has no one text to hash"
            )
    ship_package(df.sparkSession)
    row_struct = F.struct(*map(quoted, dict.fromkeys([id_column, *keep])))
    hashed_df = df.select(
        row_struct, quoted(group_column), quoted(id_column), leaf_digest(*fields)
    ).toDF("row", "group", "id", "leaf")
    with scratch_work(df.sparkSession):
        hashed_df = stage(hashed_df)
        indexed_df = with_position(
            hashed_df,
            [F.asc_nulls_first("group"), F.asc_nulls_last("id"), "leaf"],
            "position",
        )
        delete_staged(hashed_df)
        groups = indexed_df.groupBy("group").agg(
            F.min("position").alias("first"), F.count("*").alias("size")
        )
        groups, num_trees, max_tree_size = stage_measuring(
            groups, F.count("*"), F.max("size")
        )
        indexed_df = lookup_join(
            indexed_df, stage(with_position(groups, ["first"], "tree")), ["group"]
        )
        index = (F.col("position") - F.col("first")).alias("index")
        leaves = stage(
            indexed_df.select("row", "leaf", "position", "tree", index, "size"),
            lasting=True,
        )

        leaf_nodes = leaves.select("tree", F.lit(0), "index", "size", "leaf")
        nodes = _with_ancestors(leaf_nodes, max_tree_size or 0, arity, part_leaves)
        subroots = nodes.where(F.col("size") == 1).select(
            F.lit(TOP_TREE), F.lit(0), "tree", F.lit(num_trees), "digest"
        )
        top_nodes = _with_ancestors(subroots, num_trees, arity, part_leaves)
        root = top_nodes.where(F.col("size") == 1).agg(F.max("digest")).first()[0]
    return Manifest(
        root, num_trees, arity, id_column, list(fields), leaves, nodes.union(top_nodes)
    )


def build_multiproofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    part_leaves: int = LEAVES_PER_PART,
) -> DataFrame:
    """Return the minimal multiproof for each ``part``: the sibling nodes that cannot be computed from its leaves.

    Args:
        leaves: A subset of ``manifest.leaves``. Defaults to all leaves.
    """
    num_trees, arity = manifest.trees, manifest.arity
    ship_package(manifest.leaves.sparkSession)

    def find_required_nodes(partition: pa.Table) -> pa.Table:
        by_tree = _group_leaves_by_tree(partition)
        partition_id = partition["part"][0].as_py()
        by_tree[TOP_TREE, num_trees] = {tree for tree, _ in by_tree}
        missing = (
            (tree, *node)
            for (tree, size), indices in by_tree.items()
            for node in _missing_nodes(indices, size, arity)
        )
        return _table(
            [(partition_id, *node) for node in missing], _REQUIRED_NODE_SCHEMA
        )

    partitioned_leaves = _assign_parts(manifest, leaves, part_leaves).select(
        "part", "tree", "index", "size"
    )
    required_nodes = partitioned_leaves.groupBy("part").applyInArrow(
        find_required_nodes, from_arrow_schema(_REQUIRED_NODE_SCHEMA)
    )
    join_key = F.xxhash64("tree", "level", "index").alias("address")
    proof_nodes = BloomFilteredTable(
        required_nodes.select("part", join_key), "address", lasting=True
    ).join(manifest.nodes.select("*", join_key))
    return proof_nodes.select("part", "tree", "level", "index", "digest")


def build_proofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    part_leaves: int = LEAVES_PER_PART,
) -> DataFrame:
    """Return each leaf's retained columns with its ``leaf``, ``subroot`` and ``root`` digests and inclusion ``proof``.

    A proof has one step per level from the leaf, through the subroot, to the root. A single-row dataset has an empty
    proof. New columns replace retained columns with the same name.

    Args:
        leaves: A subset of ``manifest.leaves``. Defaults to all leaves.
    """
    num_trees, arity = manifest.trees, manifest.arity

    def expand_multiproof(partition: pa.Table, proof_nodes: pa.Table) -> pa.Table:
        return _MultiproofExpander(proof_nodes, arity).proofs(partition, num_trees)

    partitioned_leaves = _assign_parts(manifest, leaves, part_leaves)
    cogrouped = partitioned_leaves.groupBy("part").cogroup(
        build_multiproofs(manifest, leaves, part_leaves).groupBy("part")
    )
    proofs = cogrouped.applyInArrow(
        expand_multiproof,
        StructType(
            [partitioned_leaves.schema["row"], *from_arrow_schema(_PROOF_SCHEMA)]
        ),
    )
    retained_columns = [
        name
        for name in partitioned_leaves.schema["row"].dataType.names
        if name.lower() not in _PROOF_SCHEMA.names
    ]
    return proofs.select(
        *(F.col("row")[name].alias(name) for name in retained_columns),
        *_PROOF_SCHEMA.names,
    )


def verify_proofs(
    proofs: DataFrame, root: str | None, leaf: Column | str = "leaf"
) -> DataFrame:
    """Add ``folded_root``, recomputed from each row's ``leaf`` and ``proof``, and ``verified``, true if it equals ``root``.

    Requires no manifest or shuffle. To verify the rows' current contents, pass the ``leaf_digest`` of their fields.
    """
    leaf_column = F.col(leaf) if isinstance(leaf, str) else leaf
    computed_root = F.aggregate(
        "proof",
        leaf_column,
        lambda digest, step: F.sha2(
            F.concat(step["before"], digest, step["after"]), 256
        ),
    )
    is_verified = F.coalesce(F.col("folded_root") == F.lit(root), F.lit(False))
    return proofs.withColumn("folded_root", computed_root).withColumn(
        "verified", is_verified
    )


def diff_against_manifest(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Reconcile a dataset against its manifest. Inclusion proofs alone cannot detect deleted or duplicated rows.

    Returns one row per differing id, with ``n_lost`` (rows only in the manifest), ``n_new`` (rows only in ``df``) and
    ``difference`` (``missing``, ``added``, or ``changed`` if both apply). Duplicate rows are counted individually, null is
    treated as a regular id, and an exact copy returns no rows. Only ids and digests are shuffled.
    """
    expected_df = manifest.leaves.select(
        F.col("row")[manifest.id_column], "leaf", F.lit(1)
    )
    actual_df = df.select(
        quoted(manifest.id_column), leaf_digest(*manifest.fields), F.lit(-1)
    )
    leaf_deltas = (
        expected_df.union(actual_df)
        .toDF("id", "leaf", "lost")
        .groupBy("id", "leaf")
        .agg(F.sum("lost").alias("lost"))
    )
    delta, zero = F.col("lost"), F.lit(0)
    diff_counts = (
        leaf_deltas.where(delta != 0)
        .groupBy("id")
        .agg(
            F.sum(F.greatest(delta, zero)).alias("n_lost"),
            F.sum(F.greatest(-delta, zero)).alias("n_new"),
        )
    )
    difference = (
        F.when(F.col("n_new") == 0, "missing")
        .when(F.col("n_lost") == 0, "added")
        .otherwise("changed")
    )
    return diff_counts.select(
        F.col("id").alias(manifest.id_column),
        "n_lost",
        "n_new",
        difference.alias("difference"),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated level by level and left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _with_ancestors(
    leaf_nodes: DataFrame, max_level_size: int, arity: int, part_leaves: int
) -> DataFrame:
    """Return the leaves and all their ancestors, for trees of up to ``max_level_size`` leaves.

    Each shuffle groups nodes into blocks and computes every level of each block's subtree.
    """
    height = max(
        levels
        for levels in range(1, part_leaves.bit_length())
        if arity**levels <= part_leaves
    )
    schema = from_arrow_schema(_NODE_SCHEMA)

    def build_subtree(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        (tree, level, first_index, size), nodes = (
            block[name][0].as_py() for name in _NODE_SCHEMA.names[:-1]
        ), []
        digests = block["digest"].to_pylist()
        for parent_level in range(level + 1, level + height + 1):
            if size > 1:
                digests = [
                    _hash_children(digests[start : start + arity])
                    for start in range(0, len(digests), arity)
                ]
                first_index, size = first_index // arity, -(-size // arity)
                nodes += [
                    (tree, parent_level, first_index + offset, size, digest)
                    for offset, digest in enumerate(digests)
                ]
        return _table(nodes, _NODE_SCHEMA)

    tiers = [
        leaf_nodes.toDF(*schema.names).select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )
    ]
    while max_level_size > 1:
        frontier = tiers[-1].where(
            (F.col("level") == height * (len(tiers) - 1)) & (F.col("size") > 1)
        )
        blocks = frontier.withColumn(
            "block", F.call_function("div", "index", F.lit(arity**height))
        )
        tiers.append(
            stage(
                blocks.groupBy("tree", "block").applyInArrow(build_subtree, schema),
                lasting=True,
            )
        )
        max_level_size = -(-max_level_size // arity**height)
    return reduce(DataFrame.union, tiers)


def _assign_parts(
    manifest: Manifest, leaves: DataFrame | None, part_leaves: int
) -> DataFrame:
    selected_leaves = manifest.leaves if leaves is None else leaves
    return selected_leaves.withColumn(
        "part", F.call_function("div", "position", F.lit(part_leaves))
    )


def _group_leaves_by_tree(partition: pa.Table) -> dict[tuple[int, int], set[int]]:
    """Group a partition's leaf indices by ``(tree id, tree size)``."""
    by_tree = defaultdict(set)
    for tree, size, index in _rows(partition, "tree", "size", "index"):
        by_tree[tree, size].add(index)
    return by_tree


def _missing_nodes(
    known_indices: set[int], size: int, arity: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(level, index)`` for each sibling along the known leaves' paths to the root that is not on a path itself."""
    level = 0
    while size > 1:
        parents = {index // arity for index in known_indices}
        yield from (
            (level, index)
            for parent in parents
            for index in _child_indices(parent, size, arity)
            if index not in known_indices
        )
        known_indices, size, level = parents, -(-size // arity), level + 1


class _MultiproofExpander:
    """Expands a partition's multiproof into per-leaf proofs. Each step is built once and referenced by index."""

    def __init__(self, proof_nodes: pa.Table, arity: int):
        self._fetched = {
            node[:3]: node[3]
            for node in _rows(proof_nodes, "tree", "level", "index", "digest")
        }
        self._arity = arity
        self._steps: list[tuple[str, str]] = []

    def proofs(self, partition: pa.Table, num_trees: int) -> pa.Table:
        leaf_keys = list(_rows(partition, "tree", "index"))
        digests = dict(zip(leaf_keys, partition["leaf"].to_pylist()))
        subroots = {}
        paths = {}
        for (tree, size), indices in _group_leaves_by_tree(partition).items():
            subroots[tree], paths[tree] = self._derive(
                tree, 0, size, {index: digests[tree, index] for index in indices}
            )
        root, top_paths = self._derive(TOP_TREE, 0, num_trees, subroots)
        proofs = [paths[tree][index] + top_paths[tree] for tree, index in leaf_keys]
        steps = pa.array(self._steps, _PROOF_STEP_TYPE).take(
            pa.array([step for proof in proofs for step in proof], pa.int32())
        )
        columns = [
            partition["leaf"],
            pa.array([subroots[tree] for tree, _ in leaf_keys]),
            pa.array([root] * len(leaf_keys)),
            list_array(steps, counts_to_offsets([len(proof) for proof in proofs])),
        ]
        return pa.table([partition["row"], *columns], ["row", *_PROOF_SCHEMA.names])

    def _derive(
        self, tree: int, level: int, size: int, digests: dict[int, str]
    ) -> tuple[str, dict[int, list[int]]]:
        """Return the tree's root and, for each node in ``digests``, the indices of the proof steps leading to the root."""
        if size == 1:
            return digests[0], {0: []}
        child_digests = {
            parent: [
                digests.get(index) or self._fetched[tree, level, index]
                for index in _child_indices(parent, size, self._arity)
            ]
            for parent in {index // self._arity for index in digests}
        }
        parent_digests = {
            parent: _hash_children(children)
            for parent, children in child_digests.items()
        }
        root, parent_paths = self._derive(
            tree, level + 1, -(-size // self._arity), parent_digests
        )
        paths = {}
        for index in digests:
            parent, offset = divmod(index, self._arity)
            paths[index] = [len(self._steps), *parent_paths[parent]]
            self._steps.append(
                (
                    "".join(child_digests[parent][:offset]),
                    "".join(child_digests[parent][offset + 1 :]),
                )
            )
        return root, paths


def _child_indices(parent: int, size: int, arity: int) -> range:
    return range(parent * arity, min((parent + 1) * arity, size))


def _hash_children(digests: Iterable[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _rows(table: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in names))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))
