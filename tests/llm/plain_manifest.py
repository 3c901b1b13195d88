"""In-memory reference implementation of Merkle tree manifests, built level by level."""

import hashlib
from itertools import groupby


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(*values):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the root hash and each leaf's inclusion proof: its left and right siblings at every level."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fanout
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fanout]))
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return nodes[0], proofs


def root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def build_manifest(leaves, fanout):
    """Return (doc_id, leaf, subroot, root, proof) for each (group, doc_id, leaf) entry."""

    def sort_key(entry):
        group, doc_id, leaf = entry
        return (
            group is not None,
            (group or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf,
        )

    groups = [
        list(members)
        for _, members in groupby(sorted(leaves, key=sort_key), lambda entry: entry[0])
    ]
    subtrees = [
        build_merkle_tree([leaf for _, _, leaf in members], fanout)
        for members in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, doc_id, leaf), leaf_proof in zip(members, proofs)
    ]
