"""Response decisions and body extraction, against plain-Python versions."""

from __future__ import annotations

from annocurate.plans import assays, cohorts, responses, synonyms
from tests import brute
from tests.helpers import assert_same


def test_response_outcomes(spark, sf_small):
    want = [(ep, k, b, e) for (ep, k), (b, e) in brute.outcomes(sf_small).items()]
    assert_same(responses.response_outcomes(spark, sf_small), want)


def test_lookup_index(spark, sf_small):
    assert_same(responses.extract_lookup_ids(spark, sf_small), brute.lookup_index(sf_small))


def test_json_synonyms(spark, sf_small):
    assert_same(synonyms.extract_json_synonyms(spark, sf_small), brute.json_synonyms(sf_small))


def test_text_synonyms(spark, sf_small):
    assert_same(synonyms.extract_text_synonyms(spark, sf_small), brute.text_synonyms(sf_small))


def test_synonyms_with_fallback(spark, sf_small):
    assert_same(synonyms.synonyms_with_fallback(spark, sf_small), brute.synonyms_with_fallback(sf_small))


def test_assay_links(spark, sf_small):
    assert_same(assays.extract_assay_links(spark, sf_small), brute.assay_links(sf_small))


def test_max_phase(spark, sf_small):
    assert_same(assays.chembl_max_phase(spark, sf_small), brute.max_phase(sf_small))


def test_cohort_union(spark, sf_small):
    assert_same(cohorts.cohort_cid_union(spark, sf_small), [(c,) for c in brute.cohort_union(sf_small)])
