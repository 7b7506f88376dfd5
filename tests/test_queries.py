"""Test that every query with reference SQL returns the same rows as that SQL."""

import pytest

from daybook.queries.catalog import get_all_queries, get_reference_sql
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}
END_TO_END_QUERIES = [
    name for name, query in QUERIES.items() if ".steps." not in query.__module__
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, folder, name):
    query = QUERIES[name]
    assert_same_rows(query(spark, folder), run_sql(folder, get_reference_sql(query)))


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_query_matches_reference_sql_with_cluster_like_conf(
    spark, awkward_folder, configure, name
):
    configure(CLUSTER_LIKE_CONF)
    query = QUERIES[name]
    assert_same_rows(
        query(spark, awkward_folder), run_sql(awkward_folder, get_reference_sql(query))
    )


def test_correlations_match_reference_sql_with_small_chunks(
    spark, awkward_folder, monkeypatch
):
    for constant_name in ("SYMBOLS_PER_CHUNK", "PAIRS_PER_BATCH", "PAIRS_PER_STEP"):
        monkeypatch.setattr(f"daybook.analytics.peers.{constant_name}", 3)
    query = QUERIES["watchlist_correlations"]
    assert_same_rows(
        query(spark, awkward_folder), run_sql(awkward_folder, get_reference_sql(query))
    )


@pytest.mark.parametrize("name", ["session_csv_rejects", "session_append_defaults"])
def test_session_records_match_reference_sql_with_small_chunks(
    spark, awkward_folder, monkeypatch, name
):
    monkeypatch.setattr("daybook.sources.session_files.LINES_PER_CHUNK", 3)
    assert_same_rows(
        QUERIES[name](spark, awkward_folder),
        run_sql(awkward_folder, get_reference_sql(QUERIES[name])),
    )
