"""The jobs that write the compound tables of dataset drug names."""

from __future__ import annotations

import os

import pytest

from annocurate.plans import assays, compounds, synonyms
from annocurate.sources.sinks import VersionedTable


def test_name_job_writes_its_three_tables(spark, odd, scratch):
    done = compounds.run_name_job(spark, odd, scratch)
    assert done == {"compounds": compounds.annotate_names_compounds(spark, odd).count(),
                    "synonyms": synonyms.annotate_names_synonyms(spark, odd).count(),
                    "assay_links": assays.annotate_names_assay_links(spark, odd).count()}
    assert all(done.values()) and set(done) <= set(os.listdir(scratch))


def test_name_job_fails_without_a_resolved_name(spark, odd, scratch):
    root = os.path.join(scratch, "landed")
    os.mkdir(root)  # a copied folder would be as read-only as the tables' own
    for table in set(os.listdir(odd)) - {"id_lookup.parquet"}:
        os.symlink(os.path.join(odd, table), os.path.join(root, table))
    spark.read.parquet(f"{odd}/id_lookup.parquet").where("false").write.parquet(f"{root}/id_lookup.parquet")
    with pytest.raises(ValueError, match="no drug name"):
        compounds.run_name_job(spark, root, os.path.join(scratch, "out"))


def test_cleaning_job_adds_a_version_and_accounts_for_rows(spark, odd, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "compounds"))
    steps = compounds.run_cleaning_job(spark, odd, os.path.join(scratch, "compounds"))
    assert steps == [r.asDict() for r in compounds.row_accounting(spark, odd).orderBy("step_no").collect()]
    first = table.current()
    assert first is not None
    compounds.run_cleaning_job(spark, odd, os.path.join(scratch, "compounds"))
    assert table.current() != first
