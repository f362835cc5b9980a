"""Reports and load tables, row by row against plain-Python versions.

Reports over a built table are recomputed from the rows of that table, which
tests of its own compare with the landed data.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from annocurate.plans import assays, audit, cells, compounds, resolver, synonyms, tumors, warehouse
from tests import brute
from tests.helpers import assert_same, norm, rows

WS = " \t\r\n"


def collected(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def surplus(counts):
    return sum(n - 1 for n in counts.values())


def test_duplicate_key_audit(spark, sf_small):
    want = []
    for table, keys in (("compound_props", ["CID"]), ("chembl_xref", ["cid"]),
                        ("drug_mechanisms", ["molecule_chembl_id", "mec_id"]), ("cell_records", ["accession"]),
                        ("id_lookup", ["namespace", "lookup_key", "pos"]),
                        ("api_responses", ["endpoint", "request_key", "attempt"])):
        data = rows(sf_small, table)
        whole = Counter(tuple(norm(v) for v in r.values()) for r in data)
        keyed = Counter(tuple("" if r[k] is None else str(r[k]).lower() for k in keys) for r in data)
        want.append((table, surplus(whole), sum(n > 1 for n in keyed.values()), surplus(keyed)))
    assert_same(audit.audit_duplicate_keys(spark, sf_small), want,
                ["table_name", "surplus_rows", "duplicated_keys", "surplus_key_rows"])


def test_foreign_key_audit(spark, sf_small):
    def keys(table, column):
        return ["" if r[column] is None else str(r[column]).strip(WS) for r in rows(sf_small, table)]

    want = []
    for child, column, parent, parent_column in (
            ("dataset_drugs", "pubchem_cid", "compound_props", "CID"), ("chembl_xref", "cid", "compound_props", "CID"),
            ("drug_mechanisms", "parent_molecule_chembl_id", "drug_mechanisms", "molecule_chembl_id"),
            ("cell_name_index", "accession", "cell_records", "accession")):
        held, known = keys(child, column), set(keys(parent, parent_column))
        broken = [k for k in held if k and k not in known]
        missing = sorted(set(broken), key=str.encode)
        want.append((len(held), len(broken), len(missing), missing[:10], max(0, len(missing) - 10)))
    assert_same(audit.audit_foreign_key(spark, sf_small), want,
                ["references", "broken", "distinct_missing", "examples", "more_missing"])


COMPOUND_LIMITS = {"molecule_chembl_id": 200, "molecular_formula": 300, "molecular_weight": 50, "smiles": 2000,
                   "connectivity_smiles": 2000, "inchikey": 28, "exact_mass": 150, "monoisotopic_mass": 150}
MECHANISM_LIMITS = {"molecule_chembl_id": 200, "parent_molecule_chembl_id": 200, "action_type": 30,
                    "binding_site_comment": 30, "target_chembl_id": 30, "variant_sequence_accession": 50,
                    "variant_sequence_mutation": 50, "variant_sequence_organism": 50}


def test_constraint_audit(spark, sf_small):
    found = Counter()
    for name, df, limits, key in (
            ("pubchem_compounds", compounds.load_compound_table(spark, sf_small), COMPOUND_LIMITS, ["cid"]),
            ("chembl_mechanism", warehouse.load_mechanism_table(spark, sf_small), MECHANISM_LIMITS,
             ["molecule_chembl_id", "mec_id"])):
        data = collected(df)
        for r in data:
            for column, value in r.items():
                optional = column.startswith("variant_sequence") or (name, column) == ("pubchem_compounds", "molecule_chembl_id")
                found[name, column, "null"] += value is None and not optional
                found[name, column, "too_long"] += value is not None and len(str(value)) > limits.get(column, 1 << 60)
        found[name, ",".join(key), "duplicate_key"] += surplus(Counter(tuple(r[k] for k in key) for r in data))
        if name == "pubchem_compounds":
            ids = Counter(r["molecule_chembl_id"] for r in data if r["molecule_chembl_id"] is not None)
            found[name, "molecule_chembl_id", "duplicate_unique"] += surplus(ids)
    assert_same(audit.audit_constraints(spark, sf_small), [(*k, n) for k, n in found.items() if n],
                ["table_name", "column_name", "violation", "rows"])


def test_mechanism_table_and_summary(spark, sf_small):
    loaded = {r["molecule_chembl_id"] for r in collected(compounds.load_compound_table(spark, sf_small))} - {None}
    want = set()
    for r in rows(sf_small, "drug_mechanisms"):
        if r["molecule_chembl_id"] in loaded:
            variant = r["variant_sequence"] or {}
            want.add((r["molecule_chembl_id"], r["mec_id"], r["action_type"], r["target_chembl_id"], r["direct_interaction"],
                      variant.get("accession"), variant.get("mutation"), variant.get("tax_id")))
    assert want
    assert_same(warehouse.load_mechanism_table(spark, sf_small), sorted(want, key=str),
                ["molecule_chembl_id", "mec_id", "action_type", "target_chembl_id", "direct_interaction",
                 "variant_sequence_accession", "variant_sequence_mutation", "variant_sequence_tax_id"])
    by_action = defaultdict(list)
    for r in want:
        by_action[r[2]].append(r)
    assert_same(warehouse.mechanism_action_summary(spark, sf_small),
                [(a, len(g), len({r[0] for r in g}), len({r[3] for r in g} - {None}), sum(r[4] == 1 for r in g))
                 for a, g in by_action.items()], ["action_type", "mechanisms", "molecules", "targets", "direct"])


def test_assay_reports(spark, sf_small):
    table = collected(assays.build_assay_table(spark, sf_small))
    assert table
    groups = defaultdict(list)
    for r in table:
        groups[r["source_name"]].append(r)

    def targeted(r):
        accession = r["target_protein_accession"]
        return accession is not None and any(part != "NA" for part in accession.split(" | "))

    assert_same(assays.assay_sources(spark, sf_small),
                [(s, len(g), sum(map(targeted, g)), sum(r["activity_outcome_method"] is not None for r in g))
                 for s, g in groups.items()], ["source_name", "assays", "with_target", "outcome_known"])
    linked = Counter(aid for _, aid in set(brute.assay_links(sf_small)))
    names = {r["aid"]: r["assay_name"] for r in table}
    top = sorted(linked.items(), key=lambda x: (-x[1], x[0]))[:100]
    assert_same(assays.top_linked_assays(spark, sf_small),
                [(i, aid, n, names.get(aid)) for i, (aid, n) in enumerate(top, 1)],
                ["rank", "bioassay_aid", "compounds", "assay_name"])


def test_cell_line_reports(spark, sf_small):
    lines = collected(cells.build_cell_line_table(spark, sf_small))
    names, diseases = defaultdict(list), defaultdict(list)
    for r in collected(cells.build_cell_line_synonyms(spark, sf_small)):
        names[r["cellosaurus_accession"]].append(r["synonym"])
    terms = defaultdict(list)
    for r in collected(cells.build_cell_line_diseases(spark, sf_small)):
        diseases[r["cellosaurus_accession"]].append({k: r[k] for k in ("id", "source", "description")})
        terms[r["source"], r["id"]].append(r)
    want = [(r["accession"], r["cell_line_name"], sorted(names[r["accession"]], key=str.encode),
             sorted(diseases[r["accession"]], key=lambda d: (d["source"].encode(), d["id"].encode()))) for r in lines]
    assert_same(cells.cell_line_profile(spark, sf_small), want, ["accession", "cell_line_name", "synonyms", "diseases"])
    assert_same(cells.cell_lines_by_disease(spark, sf_small),
                [(*k, len({r["cellosaurus_accession"] for r in g}),
                  min((r["description"] for r in g if r["description"] is not None), key=str.encode, default=None))
                 for k, g in terms.items()], ["source", "id", "cell_lines", "description"])


def test_registered_accessions(spark, sf_small):
    registered = {r["accession"] for r in rows(sf_small, "cell_records")} - {None}
    new = {r[0] for r in cells.new_cell_accessions(spark, sf_small).collect()}
    assert not new & registered
    assert_same(cells.register_cell_accessions(spark, sf_small),
                [(a, False) for a in registered] + [(a, True) for a in new], ["cellosaurus_id", "is_new"])


def test_tumor_types_by_tissue(spark, sf_small):
    groups = defaultdict(list)
    for r in collected(tumors.build_tumor_table(spark, sf_small)):
        groups[r["tissue"], r["level"]].append(r["external_references"] is not None)
    assert groups
    assert_same(tumors.tumor_types_by_tissue(spark, sf_small), [(*k, len(g), sum(g)) for k, g in groups.items()],
                ["tissue", "level", "types", "with_references"])


def test_synonym_tables_of_both_jobs(spark, sf_small):
    found = brute.synonyms_with_fallback(sf_small)
    for job, wanted in ((synonyms.annotate_cids_synonyms, set(brute.cohort_union(sf_small))),
                        (synonyms.annotate_names_synonyms, {c for _, c in brute.name_to_first_cid(sf_small)})):
        df = job(spark, sf_small).cache()
        want = [(s, c, "PubChem") for c, s, _, _ in found if c in wanted]
        assert want
        assert_same(df, want, ["synonym", "pubchem_cid", "source"])
        assert df.select("version").distinct().count() == 1


def test_synonyms_without_case_repeats(spark, sf_small):
    best = {}
    for source, found in (("PubChem JSON", brute.json_synonyms(sf_small)), ("PubChem text", brute.text_synonyms(sf_small))):
        for cid, synonym, place in found:
            key = (synonym.lower(), cid, source)
            best[key] = min(best.get(key, (place, synonym)), (place, synonym))
    assert_same(synonyms.dedup_synonyms_ignore_case(spark, sf_small),
                [(synonym, cid, source) for (_, cid, source), (_, synonym) in best.items()],
                ["synonym", "pubchem_cid", "source"])


def latest_props(root):
    """The latest fetched property rows of each compound; ties keep all."""
    best = defaultdict(list)
    for r in rows(root, "compound_props"):
        held = best[r["CID"]]
        if not held or r["fetched_at"] > held[0]["fetched_at"]:
            best[r["CID"]] = [r]
        elif r["fetched_at"] == held[0]["fetched_at"]:
            held.append(r)
    return best


def test_compound_table_of_the_name_job(spark, sf_small):
    props, phases, ids = latest_props(sf_small), dict(brute.max_phase(sf_small)), {}
    for r in rows(sf_small, "chembl_xref"):
        first = (r["chembl_ids"] or "").split(";")[0]
        if first:
            ids[r["cid"]] = min(first, ids.get(r["cid"], first))
    got = collected(compounds.annotate_names_compounds(spark, sf_small))
    pairs = {(c, n) for n, c in brute.name_to_first_cid(sf_small) if c in props}
    assert pairs and Counter((r["cid"], r["mapped_name"]) for r in got) == Counter(pairs)
    for r in got:
        assert r["molecule_chembl_id"] == ids.get(r["cid"])
        assert r["chembl_max_phase"] == phases.get(r["molecule_chembl_id"])
        told = {"title": "Title", "inchikey": "InChIKey", "h_bond_donor_count": "HBondDonorCount", "volume_3d": "Volume3D",
                "xlogp": "XLogP", "fingerprint_2d": "Fingerprint2D"}
        assert any(all(norm(r[c]) == norm(p[o]) for c, o in told.items()) and r["drug_like"] == any(
            t.strip(WS).lower() == "drug and medication information" for t in (p["AnnotationTypes"] or "").split("|"))
            for p in props[r["cid"]]), r["cid"]


def test_load_compound_table(spark, sf_small):
    source = {r["cid"]: r for r in collected(compounds.annotate_cids_compounds(spark, sf_small))}
    got = collected(compounds.load_compound_table(spark, sf_small))
    assert len(got) == len(source) and len({r["date_added"] for r in got}) == 1
    ambiguous = {c for c, held in latest_props(sf_small).items() if len(held) > 1}
    for r in got:
        assert len(r) == 51 and r["fda_approval"] is None
        if r["cid"] not in ambiguous:
            assert all(norm(v) == norm(source[r["cid"]][c]) for c, v in r.items() if c not in ("fda_approval", "date_added"))


def test_unmapped_report(spark, sf_small):
    lines = {(f, token): no for f, token, no, _ in brute.identifier_tokens(sf_small)}
    want = [(r[0], r[1], lines[r[0], r[1]], r[6]) for r in brute.resolve(sf_small) if r[2] == "unmapped"]
    assert want
    assert_same(resolver.unmapped_identifier_report(spark, sf_small), want, ["file_name", "input_id", "line_no", "reason"])
