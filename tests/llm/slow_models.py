"""Naive reference implementations of the manifest and the spelling groups."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row: dict) -> str:
    values = (row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: Sequence[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of the given nodes and an inclusion proof for each."""
    indices, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, index in zip(proofs, indices):
            group, offset = groups[index // arity], index % arity
            proof.append(
                {"left": "".join(group[:offset]), "right": "".join(group[offset + 1 :])}
            )
        nodes, indices = [sha256_hex(*group) for group in groups], [
            index // arity for index in indices
        ]
    return nodes[0], proofs


def build_expected_manifest(rows: Sequence[dict], arity: int = 3) -> list[dict]:
    """Return the rows in manifest order, each with its leaf hash, subroot, root and proof."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf_hash(r))
    ):
        by_source[row["source"]].append(row | {"leaf": leaf_hash(row)})
    names = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        build_merkle_tree([row["leaf"] for row in by_source[name]], arity)
        for name in names
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        row | {"subroot": subroot, "root": root, "proof": proof + subroot_proof}
        for name, (subroot, proofs), subroot_proof in zip(names, trees, subroot_proofs)
        for row, proof in zip(by_source[name], proofs)
    ]


def one_edit_apart(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(map(str.__ne__, word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def build_expected_spellings(counts: Mapping[str, int]) -> list[dict]:
    """Compute each word's preferred form, root and neighbour count by comparing all pairs."""
    rows = {}
    for word, n in counts.items():
        neighbours = [other for other in counts if one_edit_apart(word, other)]
        candidates = [other for other in neighbours if counts[other] >= 2 * n]
        form = min(candidates, key=lambda other: (-counts[other], other), default=None)
        rows[word] = {
            "word": word,
            "n": n,
            "n_near": len(neighbours),
            "form": form,
            "root": word,
        }
    for row in rows.values():
        row["form_n"] = counts.get(row["form"])
        while rows[row["root"]]["form"]:
            row["root"] = rows[row["root"]]["form"]
    return list(rows.values())
