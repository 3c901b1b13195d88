"""A Merkle manifest of a dataset: one root that commits to every row, and for each row a proof that it belongs.

The leaves of a tree are cut into aligned blocks, and each block hashes its own subtree. The levels above are
built by a butterfly exchange. In round ``r``, blocks whose numbers differ only in digit ``r``, in base ``fanout``,
swap the subtree roots that they hold, and each hashes their common ancestor for itself. What a block receives is
exactly the next step of its proof, so after the last round it has both the root and the way there. No level is
gathered in one place, and nothing is passed down the tree.

Everything is built-in functions. Digests are lowercase hex SHA-256, and a node is that of its children's hex.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.documents import build_passthrough_struct
from evenkeel.operators.series import Series
from evenkeel.runtime import Lookup, materialize

BLOCK_LEAVES = 1024

# A step of a proof: the digests that stand before and after the path's own node among their parent's children.
_PROOF_TYPE = "array<struct<before string, after string>>"
_MANIFEST_COLUMNS = ("leaf", "subroot", "root", "proof")
_DIGEST_CHARS = 64
_MAX_LEAVES = 1 << 62


def _sha256_concat(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(*columns: str | Column) -> Column:
    """The leaf of a row. Each value counts as ``<UTF-8 bytes>:<its text>`` and null as ``-``, so none can shift."""
    texts = [
        (F.col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    ]
    return _sha256_concat(
        *(
            F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
            for text in texts
        )
    )


def compute_root_from_proof(
    leaf: str | Column, proof: str | Column = "proof"
) -> Column:
    """The root to which a proof leads from a leaf."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _sha256_concat(step["before"], node, step["after"]),
    )


@dataclass(frozen=True)
class _TreeLayout:
    """Trees whose nodes have ``fanout`` children, in blocks that hash ``block_levels`` levels on their own."""

    fanout: int
    block_levels: int

    def _height(self, n_leaves: Column) -> Column:
        widths = [
            self.fanout**level
            for level in range(_MAX_LEAVES.bit_length())
            if self.fanout**level < _MAX_LEAVES
        ]
        return F.size(
            F.filter(
                F.expr(f"array({', '.join(map(str, widths))})"),
                lambda width: width < n_leaves,
            )
        )

    def _run(self, nodes: Column, first: Column, end: Column) -> Column:
        """Those of ``nodes`` from ``first`` up to ``end`` that exist, end to end."""
        return F.array_join(
            F.transform(
                F.sequence(first, end), lambda at: F.when(at < end, F.get(nodes, at))
            ),
            "",
        )

    def _step(self, nodes: Column, own: Column) -> Column:
        first = own - own % self.fanout
        before = self._run(nodes, first, own)
        after = self._run(nodes, own + 1, first + self.fanout)
        return F.struct(before.alias("before"), after.alias("after"))

    def _levels(self) -> Column:
        """All levels of a block's subtree, from its leaves up. A lone last node is hashed like any run."""

        def grown(levels: Column, _: Column) -> Column:
            nodes = F.element_at(levels, -1)
            firsts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(self.fanout))
            return F.array_append(
                levels,
                F.transform(
                    firsts,
                    lambda at: _sha256_concat(self._run(nodes, at, at + self.fanout)),
                ),
            )

        each_level = F.array_repeat(
            F.lit(0), F.least("height", F.lit(self.block_levels))
        )
        return F.aggregate(each_level, F.array("members.leaf"), grown)

    def blocks(self, leaves: DataFrame) -> DataFrame:
        """From rows of ``tree``, ``place``, ``leaf`` and ``row``, each ``block`` with its members and levels."""
        numbered = (
            Series.of(materialize(leaves), ["tree"], ["place", "leaf"])
            .numbered()
            .rows()
        )
        block = F.expr(f"row_no div {self.fanout**self.block_levels}").alias("block")
        members = F.collect_list(F.struct("row_no", "leaf", "row"))
        members = F.array_sort(
            members, lambda one, other: (one["row_no"] - other["row_no"]).cast("int")
        )
        blocks = numbered.groupBy("tree", "n_rows", block).agg(members.alias("members"))
        blocks = blocks.withColumn("height", self._height(F.col("n_rows")))
        return materialize(blocks.withColumn("levels", self._levels()))

    def exchange(self, blocks: DataFrame) -> DataFrame:
        """For each block, its tree's root as ``node`` and the ``upper`` steps of its leaves' proofs."""
        n_rounds = F.greatest(F.col("height") - self.block_levels, F.lit(0)).alias(
            "n_rounds"
        )
        # Seats without a block fill a tree up to a power of the fanout. They relay, so every block has its partners.
        n_blocks = F.expr(f"(n_rows - 1) div {self.fanout**self.block_levels} + 1")
        seats = F.sequence(
            "block", F.pow(F.lit(self.fanout), n_rounds).cast("long") - 1, n_blocks
        )
        own_root = F.element_at("levels", -1)[0].alias("node")
        held = blocks.select("tree", "block", n_rounds, own_root, seats.alias("seats"))
        held = (
            held.withColumn("seat", F.explode("seats"))
            .drop("seats")
            .withColumn("upper", F.array().cast(_PROOF_TYPE))
        )
        held = materialize(
            held.withColumn(
                "node", F.when(F.col("seat") == F.col("block"), F.col("node"))
            )
        )

        for round_no in range(held.agg(F.max("n_rounds")).first()[0] or 0):
            stride = self.fanout**round_no
            digit = F.expr(f"seat div {stride} % {self.fanout}")
            partners = Window.partitionBy("tree", F.col("seat") - digit * stride)
            swapped = F.sort_array(
                F.collect_list(F.struct("seat", "node")).over(partners)
            )["node"]
            takes_part, nodes = F.col("n_rounds") > round_no, F.col("swapped")
            ancestor = F.when(nodes[0].isNotNull(), _sha256_concat(nodes))
            upper = F.array_append("upper", self._step(nodes, digit.cast("int")))
            climbed = {"node": ancestor, "upper": upper}
            climbed = {
                name: F.when(takes_part, value).otherwise(F.col(name))
                for name, value in climbed.items()
            }
            held = (
                held.withColumn("swapped", swapped).withColumns(climbed).drop("swapped")
            )
        return materialize(
            held.where("seat = block").select("tree", "block", "node", "upper")
        )

    def proven_leaves(self) -> Column:
        """A block's members as rows of ``row``, ``leaf`` and the ``lower`` steps of their proofs."""

        def proven(member: Column, position: Column) -> Column:
            def step(_: Column, level: Column) -> Column:
                return self._step(
                    F.get("levels", level),
                    (position / F.pow(F.lit(self.fanout), level)).cast("int"),
                )

            lower = F.transform(F.array_repeat(F.lit(0), F.size("levels") - 1), step)
            return F.struct(
                member["row"].alias("row"),
                member["leaf"].alias("leaf"),
                lower.alias("lower"),
            )

        return F.inline(F.transform("members", proven))

    def proofs(self, blocks: DataFrame, paths: DataFrame, *kept: str) -> DataFrame:
        """Each leaf's ``row``, ``leaf`` and whole ``proof``, beside the ``kept`` columns of its block's path."""
        leaves = blocks.join(paths, ["tree", "block"]).select(
            "upper", *kept, self.proven_leaves()
        )
        return leaves.select(
            "row", "leaf", *kept, F.concat("lower", "upper").alias("proof")
        )


def build_merkle_manifest(
    docs: DataFrame,
    leaf: Column,
    group: str | Column | None = None,
    fanout: int = 2,
    carry: Sequence[str | Column] = (),
    block_leaves: int = BLOCK_LEAVES,
) -> DataFrame:
    """For each row: ``doc_id``, ``carry``, its ``leaf``, its group's ``subroot``, the ``root`` and its ``proof``.

    ``leaf`` is the row's digest, as from ``row_digest``. Within a ``group``, leaves ascend by ``doc_id``, and while
    several nodes remain, every ``fanout`` consecutive ones become their hash; the last run may be shorter, even
    one node. The subroots, in the order of their groups, give the root likewise: in a second exchange, whose
    outcome each group shares among its blocks. ``fold_proof`` leads from a leaf through its subroot to the root.

    A null group or id comes first, and rows that share an id are ordered by their leaves, so a repeated row is two
    leaves. An empty table has no rows and no root. Texts of any length are read once and never moved. Other columns
    of ``docs`` may have any name, but one in ``carry`` may not have that of a result. ``block_leaves`` only divides
    the work.
    """
    if not 2 <= fanout <= block_leaves:
        raise ValueError(
            "A node has at least two children, and a block at least as many leaves."
        )
    shape = _TreeLayout(
        fanout,
        max(
            level
            for level in range(block_leaves.bit_length())
            if fanout**level <= block_leaves
        ),
    )
    # As a struct, a null group joins like any other.
    tree = F.struct(
        F.coalesce(F.lit(0) if group is None else group).alias("group")
    ).alias("tree")
    leaves = docs.select(
        tree,
        F.col("doc_id").alias("place"),
        leaf.alias("leaf"),
        build_passthrough_struct(docs, carry, _MANIFEST_COLUMNS),
    )
    blocks = shape.blocks(leaves)
    paths = shape.exchange(blocks).withColumnRenamed("node", "subroot")

    subroots = paths.where("block = 0").selectExpr(
        "0 AS tree", "tree AS place", "subroot AS leaf", "tree AS row"
    )
    groups = shape.blocks(subroots)
    crown = shape.proofs(groups, shape.exchange(groups), "node").selectExpr(
        "row AS tree", "node AS root", "proof"
    )
    proof_bytes = (groups.agg(F.max("height")).first()[0] or 0) * fanout * _DIGEST_CHARS
    paths = (
        Lookup(crown, ["tree"], proof_bytes)
        .join(paths, ["block"])
        .withColumn("upper", F.concat("upper", "proof"))
    )
    return shape.proofs(blocks, paths, "subroot", "root").select(
        "row.*", *_MANIFEST_COLUMNS
    )


def audit_dataset(
    docs: DataFrame, leaf: Column, manifest: DataFrame, root: str
) -> DataFrame:
    """Hold a copy of a dataset against a ``root`` that is trusted, by the proofs of a ``manifest`` that need not be.

    Gives each ``doc_id`` of either table a ``status``: ``intact`` if its rows are the listed ones and all fold to
    the root, ``missing`` from the copy, ``unlisted`` in the manifest, or else ``altered``. Null counts as an id.
    A row that was taken out of both tables has no status; ``covered_share`` shows whether there is one.
    """
    listed = manifest.select(
        "doc_id",
        "leaf",
        F.lit(1).alias("listed"),
        (compute_root_from_proof("leaf") == root).alias("proven"),
    )
    both = listed.unionByName(
        docs.select("doc_id", leaf.alias("leaf"), F.lit(1).alias("found")), True
    )
    tallies = [F.sum("listed").alias("listed"), F.sum("found").alias("found")]
    by_leaf = both.groupBy("doc_id", "leaf").agg(
        *tallies, F.count_if("proven").alias("proven")
    )
    agrees = F.expr("bool_and(listed <=> found AND listed <=> proven)").alias("agrees")
    status = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("listed"), "unlisted")
        .when(F.col("agrees"), "intact")
        .otherwise("altered")
    )
    return (
        by_leaf.groupBy("doc_id")
        .agg(*tallies, agrees)
        .select("doc_id", status.alias("status"))
    )


def compute_manifest_coverage(manifest: DataFrame, root: str) -> Fraction:
    """How much of the tree under a trusted ``root`` a manifest accounts for: exactly 1 if no leaf is left out.

    Every node hands its share to its children in equal parts, and a proof shows how many children each of its
    ancestors has. Proofs that do not lead to the root count nothing, and each place in the tree counts once, so
    neither a forged nor a repeated row makes up for a missing one. No rows give 0.
    """

    def times_children(parts: Column, step: Column) -> Column:
        return parts * (
            1 + F.length(F.concat(step["before"], step["after"])) / _DIGEST_CHARS
        ).cast("int")

    place = F.transform("proof", lambda step: F.length(step["before"])).alias("place")
    parts = F.aggregate("proof", F.lit(1).cast("long"), times_children).alias("parts")
    places = (
        manifest.where(compute_root_from_proof("leaf") == root)
        .select(place, parts)
        .distinct()
    )
    return sum(
        (
            Fraction(n_leaves, parts)
            for parts, n_leaves in places.groupBy("parts").count().collect()
        ),
        Fraction(),
    )
