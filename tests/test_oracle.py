"""Each catalog job equals its expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from geocorpus.plans import catalog
from geocorpus.plans import catalog_sql as Q
from tests.conftest import duck, rows_of_duck, rows_of_spark

CASES = {
    "dedup_keep_first": Q.DEDUP_KEEP_FIRST,
    "filter_country_posts": Q.FILTER_COUNTRY_POSTS,
    "flag_author_country": Q.FLAG_AUTHOR_COUNTRY,
    "flag_mentions_country": Q.FLAG_MENTIONS_COUNTRY,
    "flatten_location": Q.FLATTEN_LOCATION,
    "hydrate_ids": Q.HYDRATE_IDS,
    "project_corpus": Q.PROJECT_CORPUS,
    "corpus_rows": Q.CORPUS,
    "drop_empty_text": Q.DROP_EMPTY_TEXT,
    "clean_text": Q.CLEAN_TEXT,
    "punctuation_to_space": Q.PUNCTUATION_TO_SPACE,
    "strip_urls": Q.STRIP_URLS,
    "strip_mentions": Q.STRIP_MENTIONS,
    "strip_hashtags": Q.STRIP_HASHTAGS,
    "strip_reserved": Q.STRIP_RESERVED,
    "strip_emoji": Q.STRIP_EMOJI,
    "strip_smileys": Q.STRIP_SMILEYS,
    "collapse_whitespace": Q.COLLAPSE_WHITESPACE,
    "batch_summary": Q.BATCH_SUMMARY,
    "count_posts": Q.COUNT_POSTS,
    "count_by_mention": Q.COUNT_BY_MENTION,
    "count_text_coverage": Q.COUNT_TEXT_COVERAGE,
    "count_by_author": Q.COUNT_BY_AUTHOR,
    "mention_country_counts": Q.MENTION_COUNTRY_COUNTS,
    "location_field_coverage": Q.LOCATION_FIELD_COVERAGE,
    "cross_file_repeats": Q.CROSS_FILE_REPEATS,
    "content_orphans": Q.CONTENT_ORPHANS,
    "missing_content_ids": Q.MISSING_CONTENT_IDS,
    "hydration_rate_by_file": Q.HYDRATION_RATE_BY_FILE,
    "top_authors": Q.TOP_AUTHORS,
    "corpus_term_counts": Q.CORPUS_TERM_COUNTS,
    "retweet_share": Q.RETWEET_SHARE,
    "empty_after_clean": Q.EMPTY_AFTER_CLEAN,
    "content_lang_mix": Q.CONTENT_LANG_MIX,
    "author_mention_matrix": Q.AUTHOR_MENTION_MATRIX,
    "pending_batches": Q.PENDING_BATCHES,
    "scan_zipped_jsonl": Q.SCAN_ZIPPED_JSONL,
    "state_mentions_india": Q.STATE_MENTIONS_INDIA,
}


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    got = rows_of_spark(getattr(catalog, name)(spark, folder))
    want = rows_of_duck(duck(folder), CASES[name])
    assert got == want, (name, len(got), len(want), list((got - want).items())[:3], list((want - got).items())[:3])
