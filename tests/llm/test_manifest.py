"""Manifests against a tree built in one go from all leaves."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from annocurate.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, source, lang, n_chars, text) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each node the siblings left and right of it, level by level."""
    above: list[list] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 8 * 8
            above[leaf].append((nodes[run:i], nodes[i + 1:run + 8]))
        at = [i // 8 for i in at]
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], above


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        leaves = sorted(((r[0] is not None, r[0] or 0, plain_leaf(*r), r) for r in rows if r[2] == lang), key=lambda x: x[:3])
        trees.append((leaves, *plain_tree([x[2] for x in leaves])))
    root, upper = plain_tree([t[1] for t in trees])
    out = []
    for (leaves, subroot, paths), rest in zip(trees, upper):
        for (_, _, leaf, row), path in zip(leaves, paths):
            path = [*path, *rest]
            low = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None
            text = "".join(c.lower() if c.isascii() else c for c in row[4]) if low else row[4]
            folded = plain_leaf(*row[:4], text)
            for left, right in path:
                folded = digest(*left, folded, *right)
            out.append((row[0], leaf, subroot, root, digest(*("".join(a + b) for a, b in path)), folded, folded == root))
    return out


def odd_rows(count: int) -> list[tuple]:
    rows = [(i, "web" if i % 3 else None, ["en", "é", None, "de"][min(i % 7, 3)], i if i % 5 else None,
             [None, "", "É Text", "small"][i % 4]) for i in range(count)]
    return [*rows, *rows[:3], (None, "web", "en", 1, "No ID"), (None, "web", "en", 1, "Another"), (5, "web", "one", 1, "A")]


@pytest.mark.parametrize("count,levels", [(90, 1), (700, 4), (9, 2), (0, 4)])
def test_proofs_match_a_plain_tree(spark, tmp_path, monkeypatch, count, levels):
    whole = manifest.proofs
    monkeypatch.setattr(manifest, "proofs", lambda leaves: whole(leaves, levels))
    rows = odd_rows(count) if count else [(7, "web", "en", 4, "Alone")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path)).drop("lang").collect()
    order = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=order) == sorted(plain_manifest(rows), key=order)
    assert count < 700 or {r["verified"] for r in got} == {True, False}


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "tree string, doc_id long, digest string, current string")
    assert manifest.proofs(leaves).count() == 0
