"""Pure-Python reference implementation of the Merkle manifest."""

import hashlib

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    values = [row[name] for name in FIELDS]
    return digest(
        *("-" if val is None else f"{len(str(val).encode())}:{val}" for val in values)
    )


def build_tree(nodes, fanout):
    """Return the root hash and each leaf's proof path, as (left, right) siblings per level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for path, pos in zip(paths, positions):
            group, offset = groups[pos // fanout], pos % fanout
            path.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], paths


def build_proofs(rows, fanout=8):
    """Return a (row, subroot, root, inclusion proof) tuple for each row."""
    langs = sorted(
        {row["lang"] for row in rows}, key=lambda lang: (lang is not None, lang)
    )
    rows = sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf(row))
    )
    groups = [[row for row in rows if row["lang"] == lang] for lang in langs]
    subtrees = [build_tree(list(map(leaf, group)), fanout) for group in groups]
    root, top_paths = build_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row, subroot, root, path + top_path)
        for group, (subroot, paths), top_path in zip(groups, subtrees, top_paths)
        for row, path in zip(group, paths)
    ]


def compute_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node
