"""Plain-Python versions of the jobs, written straight from their rules, for
checking the Spark jobs row by row on small table sets."""

from __future__ import annotations

import json
import re

from tests.helpers import rows

WS = " \t\r\n"
TRANSIENT = {429, 500, 502, 503, 504}
TEXT_ENDPOINT = "pubchem/compound/cid/synonyms/txt"


def strip(s):
    return None if s is None else s.strip(WS)


def as_int(text):
    """Trimmed text that is an integer literal, else None."""
    if text is None:
        return None
    t = text.strip(WS)
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def decimal_trunc(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return int(float(t))


def parse(body):
    try:
        return json.loads(body)
    except Exception:
        return None


def outcomes(root):
    """(endpoint, request_key) -> (body, error)."""
    seen = {}
    for r in rows(root, "api_responses"):
        seen[r["response_id"]] = r
    groups = {}
    for r in seen.values():
        groups.setdefault((r["endpoint"], r["request_key"]), []).append(r)
    out = {}
    for key, rs in groups.items():
        deciding = [r for r in rs if r["attempt"] <= 6 and r["status"] is not None and r["status"] not in TRANSIENT]
        if not deciding:
            out[key] = (None, "Retries exhausted")
            continue
        d = max(deciding, key=lambda r: (r["fetched_at"], r["response_id"]))
        st = d["status"]
        if st == 200:
            if key[0] == TEXT_ENDPOINT:
                out[key] = (d["body"], None)
            else:
                try:
                    json.loads(d["body"])
                    out[key] = (d["body"], None)
                except Exception:
                    out[key] = (None, "Invalid JSON")
        elif st == 404:
            out[key] = (None, "404 (not found)")
        elif st == 400:
            out[key] = (None, "400 (bad request)")
        else:
            out[key] = (None, f"HTTP {st}")
    return out


def ok_bodies(root, endpoint):
    return [(k[1], b) for k, (b, e) in outcomes(root).items() if k[0] == endpoint and e is None]


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def lookup_index(root):
    out = []
    for (ep, key), (body, err) in outcomes(root).items():
        if err is not None or not (ep.startswith("pubchem/substance/") or ep.startswith("pubchem/compound/name/")):
            continue
        field = "SID" if ep.endswith("sids") else "CID"
        doc = json.loads(body)
        ids = []
        info = doc.get("InformationList") if isinstance(doc, dict) else None
        info = info.get("Information") if isinstance(info, dict) else None
        for it in info if isinstance(info, list) else []:
            v = it.get(field) if isinstance(it, dict) else None
            if is_int(v):
                ids.append(v)
            elif isinstance(v, list):
                ids.extend(x for x in v if is_int(x))
        ids = list(dict.fromkeys(ids))
        if not ids:
            out.append((ep, key, 0, None))
        out.extend((ep, key, i, v) for i, v in enumerate(ids))
    return out


def json_synonyms(root):
    best = {}
    for key, body in ok_bodies(root, "pubchem/compound/cid/synonyms/json"):
        doc = json.loads(body)
        info = (doc.get("InformationList") or {}).get("Information") if isinstance(doc, dict) else None
        for e_pos, ent in enumerate(info if isinstance(info, list) else []):
            cid, syns = ent.get("CID"), ent.get("Synonym")
            if not is_int(cid) or not isinstance(syns, list):
                continue
            for pos, s in enumerate(syns):
                if s is None:
                    continue
                s = str(s).strip(WS)
                if not s:
                    continue
                at = (key, e_pos, pos)
                if (cid, s) not in best or at < best[(cid, s)]:
                    best[(cid, s)] = at
    return [(cid, s, at[2]) for (cid, s), at in best.items()]


def text_synonyms(root):
    out = []
    for key, body in ok_bodies(root, TEXT_ENDPOINT):
        cid = as_int(key)
        if cid is None:
            continue
        lines = [ln.strip(WS) for ln in (body or "").split("\n")]
        lines = [ln for ln in lines if ln]
        seen = set()
        for i, ln in enumerate(lines):
            if ln not in seen:
                seen.add(ln)
                out.append((cid, ln, i))
    return out


def synonyms_with_fallback(root):
    js = json_synonyms(root)
    have = {c for c, _, _ in js}
    both = [(c, s, p, "json") for c, s, p in js] + [(c, s, p, "text") for c, s, p in text_synonyms(root)
                                                    if c not in have]
    best = {}
    for c, s, p, o in both:
        k = (c, s.lower())
        if k not in best or (p, s) < (best[k][2], best[k][1]):
            best[k] = (c, s, p, o)
    return list(best.values())


def summary_rows(root):
    for key, body in ok_bodies(root, "pubchem/compound/cid/assaysummary"):
        doc = json.loads(body)
        try:
            header = [h.lower() if isinstance(h, str) else None for h in doc["Table"]["Columns"]["Column"]]
        except Exception:
            header = None
        try:
            table_rows = doc["Table"]["Row"]
        except Exception:
            table_rows = None
        if not isinstance(table_rows, list):
            continue
        for pos, r in enumerate(table_rows):
            cells = r.get("Cell") if isinstance(r, dict) else None
            yield as_int(key), pos, header, cells


def cell(header, cells, aliases):
    if header is None or not isinstance(cells, list):
        return None
    for a in aliases:
        if a.lower() in header:
            i = header.index(a.lower())
            v = cells[i] if i < len(cells) else None
            return None if v is None else (v if isinstance(v, str) else json.dumps(v))
    return None


def assay_links(root):
    out = set()
    for cid, _, header, cells in summary_rows(root):
        aid = as_int(cell(header, cells, ("AID", "Bioassay AID")))
        if cid is not None and aid is not None:
            out.add((cid, aid))
    return sorted(out)


def toxicity(root):
    out = {}
    for (ep, key), (body, err) in outcomes(root).items():
        if ep != "pubchem/view/compound/toxicity":
            continue
        cid = as_int(key)
        if cid is None:
            continue
        vals = (None, None, None)
        if err is None:
            vals = _tox(json.loads(body))
        out[cid] = vals
    return [(c,) + v for c, v in out.items()]


def _strings(entry):
    try:
        swm = entry["Value"]["StringWithMarkup"]
    except Exception:
        return []
    return [s.get("String") for s in swm if isinstance(s, dict) and isinstance(s.get("String"), str)] \
        if isinstance(swm, list) else []


def _tox(doc):
    try:
        sections = doc["Record"]["Section"][0]["Section"][0]["Section"]
    except Exception:
        return (None, None, None)
    if not isinstance(sections, list):
        return (None, None, None)
    dili = [s for s in sections if isinstance(s, dict) and s.get("TOCHeading") == "Drug Induced Liver Injury"]
    hep = [s for s in sections if isinstance(s, dict) and s.get("TOCHeading") == "Hepatotoxicity"]
    grade = ann = like = None
    if dili:
        info = dili[-1].get("Information") or []
        for name in ("Severity Grade", "DILI Annotation"):
            hits = [e for e in info if isinstance(e, dict) and e.get("Name") == name and _strings(e)]
            if hits:
                v = _strings(hits[-1])[0]
                if name == "Severity Grade":
                    grade = as_int(v)
                else:
                    ann = v
    if hep:
        info = hep[-1].get("Information") or []
        if isinstance(info, list) and info:
            hits = [s for s in _strings(info[0]) if "Likelihood score:" in s]
            like = hits[0] if hits else None
    return (grade, ann, like)


def max_phase(root):
    out = []
    for (ep, key), (body, err) in outcomes(root).items():
        if ep != "chembl/molecule" or key == "":
            continue
        v = None
        if err is None:
            doc = json.loads(body)
            mp = doc.get("max_phase") if isinstance(doc, dict) else None
            if isinstance(mp, bool):
                mp = None
            if isinstance(mp, (int, float)):
                v = int(mp)
            elif isinstance(mp, str):
                v = decimal_trunc(mp)
        out.append((key, v))
    return out


def cohort_union(root):
    return sorted({c for c in (decimal_trunc(r["pubchem_cid"]) for r in rows(root, "dataset_drugs"))
                   if c is not None})


def first_field(line):
    """First CSV field as Python's csv reader gives it, leading BOM dropped."""
    import csv
    line = line[1:] if line.startswith("﻿") else line
    try:
        rec = next(csv.reader([line]))
    except StopIteration:
        return ""
    return rec[0] if rec else ""


def identifier_tokens(root):
    files = {}
    for r in rows(root, "list_lines"):
        if r["file_name"].startswith("uploads/inquiry/"):
            files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    out = []
    for f, lines in files.items():
        seen = set()
        for no in sorted(lines):
            field = first_field(lines[no])
            if no == 1 and field.strip(WS) and not re.fullmatch(r"[0-9]+", field.strip(WS)):
                continue
            toks = [t.strip(WS) for t in re.split(r"[;,|]", field)]
            toks = [t for t in toks if t]
            for i, t in enumerate(toks):
                if t not in seen:
                    seen.add(t)
                    out.append((f, t, no, i))
    return out


def lookup_table(root):
    idx = {}
    for r in rows(root, "id_lookup"):
        idx.setdefault((r["namespace"], r["lookup_key"]), {})[r["pos"]] = r["value"]
    return {k: list(dict.fromkeys(v[p] for p in sorted(v) if v[p] is not None)) for k, v in idx.items()}


def resolve(root):
    idx = lookup_table(root)
    labels = ["sid->cids", "compound name->cids", "substance name->cids", "substance name->sids",
              "xref/RegistryID->sids"]
    methods = ["substance/sid", "compound/name", "substance/name->cids", "substance/name->sids->cids",
               "substance/xref/RegistryID->sids->cids"]
    out = []
    for f, tok, line, pos in identifier_tokens(root):
        key = tok.lower()
        digits = re.fullmatch(r"[0-9]+", tok) is not None
        msgs, found, step5_sids = [], None, False
        for step, ns in enumerate(labels, start=1):
            ids = idx.get((ns, key))
            if ids is None:
                msg = f"{ns} failed: 404 (not found)"
            elif not ids:
                msg = f"{ns} returned no {'SIDs' if ns.endswith('sids') else 'CIDs'}"
            else:
                msg = "ok"
            if step == 1 and not digits:
                continue
            msgs.append(msg)
            if step <= 3:
                cids = ids or []
            else:
                sids = (ids or [])[:25]
                if step == 5 and sids:
                    step5_sids = True
                cids = []
                for s in sids:
                    cids.extend(idx.get(("sid->cids", str(s))) or [])
                cids = list(dict.fromkeys(cids))
            if cids and found is None:
                found = (step, cids)
                break
        if found:
            step, cids = found
            out.append((f, tok, "mapped", methods[step - 1], ";".join(map(str, cids)), cids[0], None))
        elif step5_sids:
            out.append((f, tok, "unmapped", methods[4], "", None, "Found SID(s) but no CID mapping"))
        else:
            out.append((f, tok, "unmapped", "none", "", None, "; ".join(msgs)))
    return out


def name_to_first_cid(root):
    drugs = rows(root, "dataset_drugs")
    has_t = {}
    for r in drugs:
        has_t[r["dataset"]] = has_t.get(r["dataset"], False) or r["treatment_id"] is not None
    names = set()
    for r in drugs:
        v = r["treatment_id"] if has_t[r["dataset"]] else r["drug_name"]
        if v is not None and v.strip(WS):
            names.add(v.strip(WS))
    best = {}
    for r in rows(root, "id_lookup"):
        if r["namespace"] == "compound name->cids" and r["value"] is not None:
            k = r["lookup_key"]
            if k not in best or r["pos"] < best[k][0]:
                best[k] = (r["pos"], r["value"])
    return [(n, best[n.lower()][1]) for n in names if n.lower() in best]


def merge_by_structure(root):
    props = sorted(rows(root, "compound_props"),
                   key=lambda r: (r["CID"], r["fetched_at"], r["Title"] is not None, r["Title"] or ""))
    groups = {}
    for r in props:
        groups.setdefault(r["InChIKey"], []).append(r)
    out = []
    for k, rs in groups.items():
        if len(rs) == 1:
            names = rs[0]["Title"]
        else:
            toks = []
            for r in rs:
                for t in (r["Title"] or "").split(";"):
                    t = t.strip(WS)
                    if t and t not in toks:
                        toks.append(t)
            names = "; ".join(toks)
        out.append((k, rs[0]["CID"], len(rs), names))
    return out


def first_names(root):
    best = {}
    for r in rows(root, "dataset_drugs"):
        cid = decimal_trunc(r["pubchem_cid"])
        name = r["treatment_id"] if r["treatment_id"] is not None else r["drug_name"]
        name = name.strip(WS) if name is not None else ""
        if cid is None or not name:
            continue
        if cid not in best or r["row_no"] < best[cid][0]:
            best[cid] = (r["row_no"], name)
    return {c: n for c, (_, n) in best.items()}


def assay_details(root):
    out = {}
    for (ep, key), (body, err) in outcomes(root).items():
        if ep != "pubchem/assay/aid/description":
            continue
        aid = as_int(key)
        if aid is None:
            continue
        vals = (None, None, None, None)
        if err is None:
            doc = json.loads(body)
            try:
                d = doc["PC_AssayContainer"][0]["assay"]["descr"]
            except Exception:
                d = {}
            d = d if isinstance(d, dict) else {}
            tg = d.get("target") if isinstance(d.get("target"), list) and d.get("target") else [None]
            t0 = tg[0] if isinstance(tg[0], dict) else {}
            acc = t0.get("protein_accession")
            if acc is None:
                acc = (t0.get("mol_id") or {}).get("protein_accession") if isinstance(t0.get("mol_id"), dict) else None
            src = d.get("aid_source") if isinstance(d.get("aid_source"), dict) else {}
            db = src.get("db") if isinstance(src.get("db"), dict) else {}
            name = src.get("name") if src.get("name") is not None else db.get("name")

            def sid(level):
                v = level.get("source_id")
                if isinstance(v, dict):
                    if v.get("str") is not None:
                        return v["str"]
                    i = v.get("id")
                    return None if i is None or isinstance(i, (dict, list)) else str(i)
                return None if v is None or isinstance(v, list) else str(v)
            s = sid(src)
            vals = (t0.get("name"), acc, name, s if s is not None else sid(db))
        if aid not in out or err is None:
            out[aid] = vals
    return [(a,) + v for a, v in out.items()]
