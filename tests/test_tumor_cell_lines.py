"""The tumour-type tree with its cell lines, against a walk from each type upwards."""

from __future__ import annotations

from annocurate.operators import trees
from annocurate.plans import cells, tumors
from tests import helpers


def plain_line(code: str, parent: dict[str, str | None]) -> list[str] | None:
    """The codes from the type up to the highest one; None for a circle."""
    line = [code]
    while parent.get(line[-1]) in parent:
        line.append(parent[line[-1]])
        if line[-1] in line[:-1]:
            return None
    return line


def test_circles_and_missing_parents(spark):
    parent = {"a": None, "b": "a", "c": "b", "d": "gone", "x": "y", "y": "z", "z": "x", "under": "x", "self": "self", **{f"n{i}": f"n{i + 1}" for i in range(40)}}
    links = spark.createDataFrame(list(parent.items()), "node string, parent string")
    above = trees.ancestors(links)
    found = {r["node"]: r["path"] for r in trees.paths(links, above).collect()}
    assert found == {c: line and "/".join(reversed(line)) for c in parent for line in [plain_line(c, parent)]}
    assert found["c"] == "a/b/c" and found["d"] == "d" and found["under"] is None and found["n0"].count("/") == 39
    pairs = {tuple(r) for r in above.collect()}
    assert {a for n, a in pairs if n == "under"} == {"x", "y", "z"} == {a for n, a in pairs if n == "y"}


def test_lines_found_at_several_levels_count_once(spark, scratch):
    nodes = [("top", "Top", None, {}), ("mid", "Mid", "top", {"NCI": ["C1", "C2"], "UMLS": ["C9"]}), ("low", "Low", "mid", {"NCI": ["C2", "C3"]}),
             ("alone", "Alone", "gone", None)]
    spark.createDataFrame(nodes, "code string, name string, parent string, externalReferences map<string,array<string>>").write.parquet(
        f"{scratch}/tumor_nodes.parquet")
    lines = [("A", 2, [("NCIt", "C1", "one"), ("NCIt", "C2", "two")]), ("A", 1, [("NCIt", "C3", "older record")]), ("B", 1, [("NCIt", "C3", "three")]),
             ("C", 1, [("ORDO", "C3", "other terms")]), ("D", 1, [("NCIt", "c1", "other case"), ("NCIt", "C9", "not of NCI")]), ("E", 1, None)]
    spark.createDataFrame(lines, "accession string, fetched_at int, diseases array<struct<terminology:string,accession:string,label:string>>").write.parquet(
        f"{scratch}/cell_records.parquet")
    helpers.assert_same(tumors.tumor_type_cell_lines(spark, scratch), [
        ("top", "Top", "top", 2, 0, 2), ("mid", "Mid", "top/mid", 1, 1, 2), ("low", "Low", "top/mid/low", 0, 2, 2), ("alone", "Alone", "alone", 0, 0, 0)])


def test_types_count_the_lines_of_their_subtypes(spark, sf_small):
    nodes = helpers.rows(sf_small, "tumor_nodes")
    parent = {n["code"]: n["parent"] for n in nodes}
    ids = {}
    for r in cells.build_cell_line_diseases(spark, sf_small).collect():
        if r["source"] == "NCIt":
            ids.setdefault(r["id"], set()).add(r["cellosaurus_accession"])
    own = {n["code"]: set().union(*(ids.get(i, set()) for i in dict(n["externalReferences"] or []).get("NCI") or [])) for n in nodes}
    below = {c: {d for d in parent if d != c and c in (plain_line(d, parent) or [])} for c in parent}
    want = [(n["code"], n["name"], "/".join(reversed(plain_line(n["code"], parent))), len(below[n["code"]]), len(own[n["code"]]),
             len(own[n["code"]].union(*(own[d] for d in below[n["code"]])))) for n in nodes]
    helpers.assert_same(tumors.tumor_type_cell_lines(spark, sf_small), want)
