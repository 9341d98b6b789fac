"""Expected-result SQL (DuckDB dialect) for catalog jobs whose result SQL can state.

Each constant computes, over views named after the input tables, what the
catalog function of the same name returns; the tests compare the two.  The
text-cleaning expression is built from the same pattern constants as the
Spark column functions, which are valid in both Java regex and RE2.
"""

from __future__ import annotations

from geocorpus.functions import text as X


def _re(expr: str, pattern: str, repl: str) -> str:
    return f"regexp_replace({expr}, '{pattern}', '{repl}', 'g')"


def clean_sql(expr: str) -> str:
    """DuckDB expression equal to ``functions.text.clean_text``."""
    out = _re(expr, X.URL_PATTERN, "")
    out = _re(out, X.MENTION_PATTERN, "")
    out = _re(out, X.HASHTAG_PATTERN, "")
    out = _re(out, X.RESERVED_PATTERN, " ")
    out = _re(out, X.EMOJI_PATTERN, "")
    out = _re(out, X.SMILEY_PATTERN, " ")
    out = f"translate({out}, '{X.PUNCTUATION}', '{' ' * len(X.PUNCTUATION)}')"
    out = _re(out, X.WHITESPACE_RUN_PATTERN, " ")
    return f"trim(lower({out}))"


MENTIONS_IN = "coalesce(list_contains(list_transform(tweet_locations, lambda x: x.country_code), 'in'), false)"
AUTHOR_IN = "CAST(coalesce(user_location.country_code = 'in', false) AS INTEGER)"

DEDUPED_POSTS = """
SELECT * FROM geo_posts
QUALIFY row_number() OVER (PARTITION BY file_name, tweet_id ORDER BY seq) = 1
"""

SELECTED_POSTS = f"SELECT * FROM ({DEDUPED_POSTS}) WHERE {MENTIONS_IN}"

DAILY_BATCHES = "SELECT file_name, batch_date FROM batch_files WHERE file_name LIKE 'en_geo_%'"

JOINED_TEXT = f"""
SELECT s.file_name, s.tweet_id, t.full_text,
       CAST(coalesce(s.user_location.country_code = 'in', false) AS INTEGER) AS is_user_india_based
FROM ({SELECTED_POSTS}) s LEFT JOIN tweet_texts t ON s.tweet_id = t.id
"""

CORPUS = f"""
SELECT file_name, tweet_id, full_text, is_user_india_based FROM (
  SELECT file_name, tweet_id, {clean_sql('full_text')} AS full_text, is_user_india_based FROM ({JOINED_TEXT}))
WHERE full_text IS NOT NULL AND full_text <> ''
"""

DEDUP_KEEP_FIRST = f"""
SELECT file_name, seq, tweet_id, created_at, user_id, geo_source, user_location, geo, place, tweet_locations
FROM ({DEDUPED_POSTS})
"""

FILTER_COUNTRY_POSTS = f"""
SELECT file_name, seq, tweet_id, created_at, user_id, geo_source, user_location, geo, place, tweet_locations
FROM geo_posts WHERE {MENTIONS_IN}
"""

FLAG_AUTHOR_COUNTRY = f"SELECT file_name, seq, {AUTHOR_IN} AS is_user_india_based FROM geo_posts"

FLAG_MENTIONS_COUNTRY = f"SELECT file_name, seq, CAST({MENTIONS_IN} AS INTEGER) AS is_tweet_locations_inc_india FROM geo_posts"

FLATTEN_LOCATION = """
SELECT file_name, seq, user_location.country_code AS user_location_country_code,
       user_location.state AS user_location_state, user_location.county AS user_location_county,
       user_location.city AS user_location_city
FROM geo_posts
"""

HYDRATE_IDS = f"""
SELECT * FROM tweet_texts
WHERE id IN (SELECT tweet_id FROM ({SELECTED_POSTS}) WHERE tweet_id IS NOT NULL)
"""

PROJECT_CORPUS = JOINED_TEXT

REGIONAL_CORPUS = CORPUS

DROP_EMPTY_TEXT = CORPUS

CLEAN_TEXT = f"SELECT id, {clean_sql('full_text')} AS full_text FROM tweet_texts"

PUNCTUATION_TO_SPACE = f"SELECT id, translate(full_text, '{X.PUNCTUATION}', '{' ' * len(X.PUNCTUATION)}') AS full_text FROM tweet_texts"

STRIP_URLS = f"SELECT id, {_re('full_text', X.URL_PATTERN, '')} AS full_text FROM tweet_texts"
STRIP_MENTIONS = f"SELECT id, {_re('full_text', X.MENTION_PATTERN, '')} AS full_text FROM tweet_texts"
STRIP_HASHTAGS = f"SELECT id, {_re('full_text', X.HASHTAG_PATTERN, '')} AS full_text FROM tweet_texts"
STRIP_RESERVED = f"SELECT id, {_re('full_text', X.RESERVED_PATTERN, ' ')} AS full_text FROM tweet_texts"
STRIP_EMOJI = f"SELECT id, {_re('full_text', X.EMOJI_PATTERN, '')} AS full_text FROM tweet_texts"
STRIP_SMILEYS = f"SELECT id, {_re('full_text', X.SMILEY_PATTERN, ' ')} AS full_text FROM tweet_texts"
COLLAPSE_WHITESPACE = f"SELECT id, {_re('full_text', X.WHITESPACE_RUN_PATTERN, ' ')} AS full_text FROM tweet_texts"

_POST_COUNTS = f"""
SELECT file_name, count(*) AS total_tweets,
       count(*) FILTER (WHERE {MENTIONS_IN}) AS india_specific_tweets,
       count(*) FILTER (WHERE NOT {MENTIONS_IN}) AS outside_india_tweets
FROM ({DEDUPED_POSTS}) GROUP BY file_name
"""

_TEXT_COUNTS = f"""
SELECT file_name,
       count(full_text) AS india_specific_tweets_with_full_text,
       count(*) FILTER (WHERE full_text IS NULL) AS india_specific_tweets_without_full_text
FROM ({JOINED_TEXT}) GROUP BY file_name
"""

_AUTHOR_COUNTS = f"""
SELECT file_name,
       count(*) FILTER (WHERE is_user_india_based = 1) AS india_full_text_tweet_india_users,
       count(*) FILTER (WHERE is_user_india_based = 0) AS india_full_text_tweet_outside_india_users
FROM ({CORPUS}) GROUP BY file_name
"""

BATCH_SUMMARY = f"""
SELECT d.file_name,
       CAST(coalesce(p.total_tweets, 0) AS BIGINT) AS total_tweets,
       CAST(coalesce(p.india_specific_tweets, 0) AS BIGINT) AS india_specific_tweets,
       CAST(coalesce(p.outside_india_tweets, 0) AS BIGINT) AS outside_india_tweets,
       CAST(coalesce(t.india_specific_tweets_with_full_text, 0) AS BIGINT) AS india_specific_tweets_with_full_text,
       CAST(coalesce(t.india_specific_tweets_without_full_text, 0) AS BIGINT) AS india_specific_tweets_without_full_text,
       CAST(coalesce(a.india_full_text_tweet_india_users, 0) AS BIGINT) AS india_full_text_tweet_india_users,
       CAST(coalesce(a.india_full_text_tweet_outside_india_users, 0) AS BIGINT) AS india_full_text_tweet_outside_india_users
FROM ({DAILY_BATCHES}) d
LEFT JOIN ({_POST_COUNTS}) p USING (file_name)
LEFT JOIN ({_TEXT_COUNTS}) t USING (file_name)
LEFT JOIN ({_AUTHOR_COUNTS}) a USING (file_name)
"""

COUNT_POSTS = f"SELECT file_name, total_tweets FROM ({BATCH_SUMMARY})"
COUNT_BY_MENTION = f"SELECT file_name, india_specific_tweets, outside_india_tweets FROM ({BATCH_SUMMARY})"
COUNT_TEXT_COVERAGE = f"""SELECT file_name, india_specific_tweets_with_full_text,
  india_specific_tweets_without_full_text FROM ({BATCH_SUMMARY})"""
COUNT_BY_AUTHOR = f"""SELECT file_name, india_full_text_tweet_india_users,
  india_full_text_tweet_outside_india_users FROM ({BATCH_SUMMARY})"""

MENTION_COUNTRY_COUNTS = f"""
SELECT file_name, code AS country_code, CAST(count(*) AS BIGINT) AS posts FROM (
  SELECT file_name, unnest(list_distinct(list_filter(list_transform(tweet_locations, lambda x: x.country_code),
                                                     lambda c: c IS NOT NULL))) AS code
  FROM ({DEDUPED_POSTS}))
GROUP BY file_name, code
"""

LOCATION_FIELD_COVERAGE = f"""
WITH f AS (
  SELECT file_name,
         user_location.country_code IS NOT NULL AS u, geo.country_code IS NOT NULL AS g,
         place.country_code IS NOT NULL AS p,
         coalesce(len(list_filter(tweet_locations, lambda e: e IS NOT NULL)) > 0, false) AS m
  FROM ({DEDUPED_POSTS})),
c AS (
  SELECT file_name, count(*) AS posts, count(*) FILTER (WHERE u) AS with_user_country,
         count(*) FILTER (WHERE g) AS with_geo_country, count(*) FILTER (WHERE p) AS with_place_country,
         count(*) FILTER (WHERE m) AS with_mentions, count(*) FILTER (WHERE NOT (u OR g OR p OR m)) AS no_location
  FROM f GROUP BY file_name)
SELECT d.file_name, CAST(coalesce(posts, 0) AS BIGINT) AS posts,
       CAST(coalesce(with_user_country, 0) AS BIGINT) AS with_user_country,
       CAST(coalesce(with_geo_country, 0) AS BIGINT) AS with_geo_country,
       CAST(coalesce(with_place_country, 0) AS BIGINT) AS with_place_country,
       CAST(coalesce(with_mentions, 0) AS BIGINT) AS with_mentions,
       CAST(coalesce(no_location, 0) AS BIGINT) AS no_location
FROM ({DAILY_BATCHES}) d LEFT JOIN c USING (file_name)
"""

CROSS_FILE_REPEATS = """
SELECT tweet_id, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files, min(file_name) AS first_file,
       max(file_name) AS last_file
FROM geo_posts WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING count(DISTINCT file_name) >= 2
"""

CONTENT_ORPHANS = """
SELECT id, CAST(count(*) AS BIGINT) AS n_rows FROM tweet_texts
WHERE id NOT IN (SELECT tweet_id FROM geo_posts WHERE tweet_id IS NOT NULL)
GROUP BY id
"""

MISSING_CONTENT_IDS = f"""
SELECT file_name, tweet_id FROM ({SELECTED_POSTS})
WHERE tweet_id IS NOT NULL AND tweet_id NOT IN (SELECT id FROM tweet_texts)
"""

HYDRATION_RATE_BY_FILE = f"""
WITH s AS (SELECT DISTINCT file_name, tweet_id FROM ({SELECTED_POSTS}) WHERE tweet_id IS NOT NULL),
c AS (SELECT file_name, count(*) AS selected_ids,
             count(*) FILTER (WHERE tweet_id IN (SELECT id FROM tweet_texts)) AS found_ids
      FROM s GROUP BY file_name)
SELECT d.file_name, CAST(coalesce(selected_ids, 0) AS BIGINT) AS selected_ids,
       CAST(coalesce(found_ids, 0) AS BIGINT) AS found_ids,
       CASE WHEN coalesce(selected_ids, 0) > 0 THEN found_ids / selected_ids END AS rate
FROM ({DAILY_BATCHES}) d LEFT JOIN c USING (file_name)
"""

TOP_AUTHORS = f"""
WITH d AS ({DEDUPED_POSTS}),
a AS (SELECT user_id, count(*) AS posts, count(*) FILTER (WHERE {MENTIONS_IN}) AS india_posts
      FROM d WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(posts AS BIGINT) AS posts, CAST(india_posts AS BIGINT) AS india_posts,
       posts / (SELECT count(*) FROM d) AS share_of_all
FROM a ORDER BY posts DESC, user_id LIMIT 20
"""

CORPUS_TERM_COUNTS = f"""
WITH r AS (SELECT row_number() OVER () AS rid, full_text FROM ({CORPUS})),
t AS (SELECT rid, unnest(string_split(full_text, ' ')) AS term FROM r)
SELECT term, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS rows
FROM t GROUP BY term
"""

RETWEET_SHARE = f"""
WITH j AS (SELECT file_name, full_text, {clean_sql('full_text')} AS c FROM ({JOINED_TEXT})),
k AS (SELECT file_name, count(*) FILTER (WHERE c <> '') AS corpus_rows,
             count(*) FILTER (WHERE c <> '' AND starts_with(full_text, 'RT @')) AS retweets
      FROM j GROUP BY file_name)
SELECT d.file_name, CAST(coalesce(corpus_rows, 0) AS BIGINT) AS corpus_rows,
       CAST(coalesce(retweets, 0) AS BIGINT) AS retweets,
       CASE WHEN coalesce(corpus_rows, 0) > 0 THEN retweets / corpus_rows END AS share
FROM ({DAILY_BATCHES}) d LEFT JOIN k USING (file_name)
"""

EMPTY_AFTER_CLEAN = f"""
SELECT file_name, tweet_id, full_text AS raw_text FROM ({JOINED_TEXT})
WHERE full_text IS NOT NULL AND {clean_sql('full_text')} = ''
"""

CONTENT_LANG_MIX = f"""
SELECT s.file_name, t.lang, CAST(count(*) AS BIGINT) AS rows
FROM ({SELECTED_POSTS}) s JOIN tweet_texts t ON s.tweet_id = t.id GROUP BY s.file_name, t.lang
"""

AUTHOR_MENTION_MATRIX = f"""
WITH d AS (SELECT user_location.country_code AS author_code,
                  list_distinct(list_filter(list_transform(tweet_locations, lambda x: x.country_code),
                                            lambda c: c IS NOT NULL)) AS codes
           FROM ({DEDUPED_POSTS})),
e AS (SELECT author_code, unnest(CASE WHEN coalesce(len(codes), 0) > 0 THEN codes ELSE [NULL::VARCHAR] END)
             AS mentioned_code FROM d)
SELECT author_code, mentioned_code, CAST(count(*) AS BIGINT) AS posts FROM e GROUP BY ALL
"""

PENDING_BATCHES = """
WITH done AS (SELECT DISTINCT file_name, stage FROM stage_runs WHERE status = 'ok' AND finished_at IS NOT NULL),
st AS (SELECT * FROM (VALUES ('download', 1), ('extract', 2), ('filter', 3), ('hydrate', 4), ('merge', 5),
                              ('clean', 6), ('summary', 7)) v(stage, k)),
d AS (SELECT file_name, batch_date, archive_bytes IS NOT NULL AS has_archive FROM batch_files
      WHERE file_name LIKE 'en_geo_%'),
nxt AS (SELECT d.file_name, min(st.k) AS k FROM d, st
        WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.file_name = d.file_name AND done.stage = st.stage)
        GROUP BY d.file_name)
SELECT d.file_name, d.batch_date, st.stage AS next_stage, d.has_archive
FROM d JOIN nxt USING (file_name) JOIN st ON st.k = nxt.k
WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.file_name = d.file_name AND done.stage = 'summary')
"""

SCAN_ZIPPED_JSONL = """
SELECT l.file_name, l.line_no AS seq, l.line FROM post_lines l
JOIN batch_files b ON l.file_name = b.file_name AND l.member = b.member_name
"""

RESUME_FROM_MERGED = f"""
SELECT file_name, tweet_id, full_text, is_user_india_based FROM (
  SELECT file_name, CAST(tweet_id AS BIGINT) AS tweet_id,
         {clean_sql("nullif(full_text, '')")} AS full_text,
         CAST(is_user_india_based AS INTEGER) AS is_user_india_based
  FROM merged_checkpoint)
WHERE full_text IS NOT NULL AND full_text <> ''
"""

STATE_MENTIONS_INDIA = f"""
WITH e AS (SELECT file_name, seq, unnest(tweet_locations) AS e FROM ({DEDUPED_POSTS})),
n AS (SELECT DISTINCT file_name, seq,
             lower(trim(regexp_replace(e.state, '{X.WHITESPACE_RUN_PATTERN}', ' ', 'g'))) AS state
      FROM e WHERE e.country_code = 'in')
SELECT file_name, state, CAST(count(*) AS BIGINT) AS posts FROM n
WHERE state IS NOT NULL AND state <> '' GROUP BY file_name, state
"""
