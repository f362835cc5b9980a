"""Jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from annocurate.plans import catalog, cohorts, compounds, resolver, responses
from tests.helpers import bag, spark_bag

CASES = [
    (cohorts.cohort_cid_union, cohorts.COHORT_CID_UNION_SQL),
    (cohorts.cohort_cid_overlap, cohorts.COHORT_CID_OVERLAP_SQL),
    (cohorts.harvest_drug_vocabulary, cohorts.HARVEST_DRUG_VOCABULARY_SQL),
    (compounds.drop_incomplete_compounds, compounds.DROP_INCOMPLETE_COMPOUNDS_SQL),
    (compounds.strip_quotes, compounds.STRIP_QUOTES_SQL),
    (compounds.drug_like_flag, compounds.DRUG_LIKE_FLAG_SQL),
    (compounds.first_chembl_id, compounds.FIRST_CHEMBL_ID_SQL),
    (compounds.duplicate_key_examples, compounds.DUPLICATE_KEY_EXAMPLES_SQL),
    (compounds.name_to_first_cid, compounds.NAME_TO_FIRST_CID_SQL),
    (compounds.compounds_without_properties, compounds.COMPOUNDS_WITHOUT_PROPERTIES_SQL),
    (responses.response_outcomes, responses.RESPONSE_OUTCOMES_SQL),
    (responses.late_landed_responses, responses.LATE_LANDED_RESPONSES_SQL),
    (catalog.field_catalog_export, catalog.FIELD_CATALOG_EXPORT_SQL),
    (resolver.lookup_namespace_ids, resolver.LOOKUP_NAMESPACE_IDS_SQL),
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    con = duck(sf_small)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = bag([dict(zip(cols, r)) for r in cur.fetchall()], cols)
    df = job(spark, sf_small)
    assert df.columns == cols
    got = spark_bag(df)
    if "max_delay_hours" in cols:
        rnd = lambda b: {tuple(round(x, 6) if isinstance(x, float) else x for x in k): v for k, v in b.items()}
        got, want = rnd(got), rnd(want)
    assert got == want, (f"missing {list((want - got).items())[:3] if hasattr(want, '__sub__') else ''}")
