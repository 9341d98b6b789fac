"""Ready-made jobs over a folder of input tables, one function per report or step.

Each function takes a Spark session and the folder holding the Parquet
tables (``geo_posts``, ``tweet_texts``, ``post_lines``, ``merged_checkpoint``,
``batch_files``, ``stage_runs``) and returns a DataFrame; nothing runs until
the caller acts on it, except where a step must write (see ``plans.job``).
Defaults: country ``in`` with label ``india``, the daily batches of the batch
list, and the full tables; no row is capped or sampled unless sampling is the
point of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocorpus.functions import locations as FL
from geocorpus.operators import authors as A
from geocorpus.operators import bursts as BU
from geocorpus.operators import conversations as CO
from geocorpus.operators import corpus as C
from geocorpus.operators import corrections as CR
from geocorpus.operators import cube as CU
from geocorpus.operators import locations as LO
from geocorpus.operators import phrases as PH
from geocorpus.operators import places as PL
from geocorpus.operators import profiles as P
from geocorpus.operators import replies as R
from geocorpus.operators import search as SE
from geocorpus.operators import sketches as SK
from geocorpus.operators import summary as S
from geocorpus.operators import terms as TM
from geocorpus.operators import threads as TH
from geocorpus.operators import topics as TO
from geocorpus.operators import learning as LR
from geocorpus.operators import updates as U
from geocorpus.operators import validation as V
from geocorpus.operators.cleaning import apply_text_step
from geocorpus.operators.dedup import dedup_keep_first as _dedup
from geocorpus.plans import job as JB
from geocorpus.plans import stages as ST
from geocorpus.schemas import summary_names
from geocorpus.session import new_work_dir
from geocorpus.sinks import batches as K
from geocorpus.sources import archives as AR
from geocorpus.sources import jsonl as J
from geocorpus.sources import manifest as M
from geocorpus.sources import merged_csv as MC
from geocorpus.sources import tables as TB


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return TB.daily_batches(TB.batch_files(spark, folder))


def _update_posts(spark: SparkSession, folder: str) -> DataFrame:
    return J.as_posts(J.scan_jsonl(TB.post_lines(spark, folder)))


# Location steps over every post row.

def flatten_location(spark: SparkSession, folder: str, col: str = "user_location") -> DataFrame:
    posts = TB.posts(spark, folder).select("file_name", "seq", col)
    return LO.flatten_location(posts, col).drop(col)


def flatten_all_locations(spark: SparkSession, folder: str) -> DataFrame:
    posts = TB.posts(spark, folder).select("file_name", "seq", "user_location", "geo", "place")
    return LO.flatten_all_locations(posts).drop("user_location", "geo", "place")


def mentioned_location_arrays(spark: SparkSession, folder: str) -> DataFrame:
    posts = TB.posts(spark, folder).select("file_name", "seq", "tweet_locations")
    return LO.mentioned_location_arrays(posts).drop("tweet_locations")


def flag_author_country(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    posts = TB.posts(spark, folder).select("file_name", "seq", "user_location")
    return LO.flag_author_country(posts, country, label).drop("user_location")


def flag_mentions_country(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    posts = TB.posts(spark, folder).select("file_name", "seq", "tweet_locations")
    return LO.flag_mentions_country(posts, country, label).drop("tweet_locations")


def rename_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    posts = TB.posts(spark, folder)
    cols = ["file_name", "seq", "tweet_id", "created_at", "user_id", "geo_source",
            "user_location", "geo", "place", "tweet_locations"]
    return LO.rename_raw_columns(posts.select(*cols))


def filter_country_posts(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    posts = TB.posts(spark, folder)
    cols = ["file_name", "seq", "tweet_id", "created_at", "user_id", "geo_source",
            "user_location", "geo", "place", "tweet_locations"]
    return LO.filter_country_posts(posts.select(*cols), country)


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    posts = TB.posts(spark, folder)
    cols = ["file_name", "seq", "tweet_id", "created_at", "user_id", "geo_source",
            "user_location", "geo", "place", "tweet_locations"]
    return _dedup(posts.select(*cols))


# Lookup, join and corpus.

def hydrate_ids(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return C.hydrate_ids(TB.posts(spark, folder), TB.texts(spark, folder), country)


def merge_content(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    cols = ["file_name", "seq", "tweet_id", "created_at", "user_id", "geo_source",
            "user_location", "geo", "place", "tweet_locations"]
    posts = TB.posts(spark, folder).select(*cols)
    return C.merged_table(posts, TB.texts(spark, folder), country, label)


def project_corpus(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    return C.joined_text(TB.posts(spark, folder), TB.texts(spark, folder), country, label)


def drop_empty_text(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    return C.clean_corpus(C.joined_text(TB.posts(spark, folder), TB.texts(spark, folder), country, label), label)


def corpus_rows(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    """The cleaned corpus as a plan (no files written)."""
    return C.regional_corpus(TB.posts(spark, folder), TB.texts(spark, folder), country, label)


# Counts.

def batch_summary(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    return S.batch_summary(_daily(spark, folder), TB.posts(spark, folder), TB.texts(spark, folder), country, label)


def count_posts(spark: SparkSession, folder: str) -> DataFrame:
    return S.count_posts(_daily(spark, folder), TB.posts(spark, folder))


def count_by_mention(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    return S.count_by_mention(_daily(spark, folder), TB.posts(spark, folder), country, label)


def count_text_coverage(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    return S.count_text_coverage(_daily(spark, folder), TB.posts(spark, folder), TB.texts(spark, folder), country, label)


def count_by_author(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    return S.count_by_author(_daily(spark, folder), corpus_rows(spark, folder, country, label), label)


def profile_merged(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    posts = TB.posts(spark, folder).select("file_name", "seq", "tweet_id", "user_location", "tweet_locations")
    sel = C.selected_posts(posts, country).select(
        "file_name", "tweet_id", FL.author_in_country(country).alias(f"is_user_{label}_based"),
        FL.mentions_country(country).alias(f"is_tweet_locations_inc_{label}"))
    merged = C.merge_content(sel, TB.texts(spark, folder).select("id", "full_text"))
    return S.profile_merged(merged, label)


def union_summaries(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    """Daily summaries and the update batch's summary in one table, one plan."""
    cols = ["file_name", "seq", "tweet_id", "user_location", "tweet_locations"]
    posts = TB.posts(spark, folder).select(*cols).unionByName(_update_posts(spark, folder).select(*cols))
    manifest = _daily(spark, folder).select("file_name").unionByName(
        spark.range(1).select(F.lit(TB.UPDATE_BATCH).alias("file_name")))
    return S.batch_summary(manifest, posts, TB.texts(spark, folder), country, label)


# Text steps over every text record.

def _text_step(step: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return apply_text_step(TB.texts(spark, folder), step)
    run.__name__ = step
    run.__doc__ = f"``id`` and ``full_text`` after the ``{step}`` step, one row per text record."
    return run


strip_urls = _text_step("strip_urls")
strip_mentions = _text_step("strip_mentions")
strip_hashtags = _text_step("strip_hashtags")
strip_reserved = _text_step("strip_reserved")
strip_emoji = _text_step("strip_emoji")
strip_smileys = _text_step("strip_smileys")
tokenize_entities = _text_step("tokenize_entities")
punctuation_to_space = _text_step("punctuation_to_space")
collapse_whitespace = _text_step("collapse_whitespace")
lower_trim = _text_step("lower_trim")
clean_text = _text_step("clean_text")


# Sources.

def scan_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    return J.scan_jsonl(TB.post_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that cannot become posts, as the job's quarantine table holds them."""
    job = _job(spark, "bad-lines")
    return job.store("quarantine", J.quarantine_bad_lines(TB.post_lines(spark, folder)), batches=None)


def scan_zipped_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Data-member lines of each listed batch, from the raw archive line table."""
    return AR.scan_zipped_jsonl(TB.post_lines(spark, folder), TB.batch_files(spark, folder))


def scan_date_range(spark: SparkSession, folder: str, start: str = M.DEFAULT_START, end: str = M.DEFAULT_END) -> DataFrame:
    return M.scan_date_range(spark, TB.batch_files(spark, folder), start, end)


def scan_extra_batch(spark: SparkSession, folder: str, start: str = M.DEFAULT_START, end: str = M.DEFAULT_END,
                     include_update: bool = True) -> DataFrame:
    return M.scan_extra_batch(spark, TB.batch_files(spark, folder), start, end, include_update)


def scan_merged_csv(spark: SparkSession, folder: str) -> DataFrame:
    return MC.type_merged_rows(TB.merged_checkpoint(spark, folder))


def validate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Broken rules of every post, stored per batch."""
    return _job(spark, "post-rules").store("violations", V.violations(TB.posts(spark, folder)), batches=None)


def pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    return ST.pending_batches(TB.batch_files(spark, folder), TB.stage_runs(spark, folder))


def apply_place_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of current locations, one row per post id, and return it."""
    current = U.apply_place_updates(TB.posts(spark, folder), J.scan_jsonl(TB.post_lines(spark, folder)))
    path = f"{new_work_dir(spark, 'current-locations')}/locations"
    current.write.parquet(path)
    return spark.read.schema(current.schema).parquet(path)


# Profiles.

def _joined(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    return C.joined_text(TB.posts(spark, folder), TB.texts(spark, folder), country, label)


def mention_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.mention_country_counts(TB.posts(spark, folder))


def author_mention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return P.author_mention_matrix(TB.posts(spark, folder))


def all_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.all_country_summary(TB.posts(spark, folder), TB.texts(spark, folder))


def location_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return P.location_field_coverage(_daily(spark, folder), TB.posts(spark, folder))


def state_mentions_india(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.state_mentions_india(TB.posts(spark, folder), country)


def top_mentioned_cities(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.top_mentioned_cities(TB.posts(spark, folder), country)


def daily_india_share(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.daily_share(_daily(spark, folder), TB.posts(spark, folder), country)


def late_posts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return P.late_posts_by_file(_daily(spark, folder), TB.posts(spark, folder))


def cross_file_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return P.cross_file_repeats(TB.posts(spark, folder))


def duplicate_profile(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.duplicate_profile(_daily(spark, folder), TB.posts(spark, folder), country)


def content_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return P.content_id_conflicts(TB.texts(spark, folder))


def missing_content_ids(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.missing_content_ids(TB.posts(spark, folder), TB.texts(spark, folder), country)


def top_authors(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.top_authors(TB.posts(spark, folder), country)


def author_home_country(spark: SparkSession, folder: str) -> DataFrame:
    return P.author_home_country(TB.posts(spark, folder))


def content_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return P.content_orphans(TB.posts(spark, folder), TB.texts(spark, folder))


def hydration_rate_by_file(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.hydration_rate_by_file(_daily(spark, folder), TB.posts(spark, folder), TB.texts(spark, folder), country)


def content_lang_mix(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    posts = TB.posts(spark, folder).select("file_name", "seq", "tweet_id", "tweet_locations")
    sel = C.selected_posts(posts, country).select("file_name", "tweet_id")
    txt = TB.texts(spark, folder).select(F.col("id").alias("__id"), "lang")
    matched = sel.join(txt, sel["tweet_id"] == txt["__id"], "inner")
    return P.content_lang_mix(matched)


def empty_after_clean(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.empty_after_clean(_joined(spark, folder, country))


def retweet_share(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.retweet_share(_daily(spark, folder), _joined(spark, folder, country))


def text_length_by_file(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return P.text_length_by_file(_joined(spark, folder, country))


def corpus_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return TM.corpus_term_counts(corpus_rows(spark, folder))


def daily_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return TM.daily_top_terms(corpus_rows(spark, folder))


def top_hashtags(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return TM.top_hashtags(_joined(spark, folder, country))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Set phrases of the corpus: words that follow each other far more often than chance."""
    return PH.corpus_phrases(corpus_rows(spark, folder))


def weekly_topics(spark: SparkSession, folder: str) -> DataFrame:
    """What the corpus talks about, and how much of each week each topic takes up."""
    return TO.weekly_topics(corpus_rows(spark, folder))


def term_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which a corpus term was used far more than usual."""
    return BU.term_bursts(corpus_rows(spark, folder))


def corpus_search(spark: SparkSession, folder: str) -> DataFrame:
    """Index the corpus by words; returns the ten best matches for each hashtag used with it."""
    index = new_work_dir(spark, "search-index")
    SE.build_index(corpus_rows(spark, folder), index)
    return SE.search_index(spark, index, SE.hashtag_searches(_joined(spark, folder)))


def location_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and distinct authors by country, state and week with all subtotals, from counts stored per batch."""
    path = new_work_dir(spark, "location-counts")
    CU.add_batches(TB.posts(spark, folder), path)
    return CU.location_cube(spark, path)


# Sketches and samples.

def approx_distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_distinct_posts(_daily(spark, folder), TB.posts(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_distinct_authors(_daily(spark, folder), TB.posts(spark, folder))


def approx_text_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_text_length_quantiles(corpus_rows(spark, folder))


def approx_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_top_cities(TB.posts(spark, folder))


def sample_corpus(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 20200201) -> DataFrame:
    return SK.sample_corpus(corpus_rows(spark, folder), fraction, seed)


# Threads and learned helpers.

def reply_thread_roots(spark: SparkSession, folder: str) -> DataFrame:
    return TH.reply_thread_roots(TB.texts(spark, folder))


def thread_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return TH.thread_sizes(TH.reply_thread_roots(TB.texts(spark, folder)))


def conversation_corpus(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    """The texts of all reply threads in which some post mentions the country, in reading order."""
    return CO.conversation_corpus(TB.posts(spark, folder), TB.texts(spark, folder), country, label)


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Authors ranked by how much of the conversation answers them."""
    return R.author_influence(R.reply_links(TB.texts(spark, folder)))


def reply_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the people an author exchanges replies with also reply to each other."""
    return R.reply_triangles(R.reply_links(TB.texts(spark, folder)))


def reply_core(spark: SparkSession, folder: str) -> DataFrame:
    """How deep in the densest part of the conversation each author is."""
    return R.reply_core(R.reply_links(TB.texts(spark, folder)))


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's posts split into sessions without a pause of half an hour."""
    return A.author_sessions(TB.posts(spark, folder))


def author_location_at_post(spark: SparkSession, folder: str) -> DataFrame:
    """Each text record with its author's last known location at that time."""
    return A.author_location_at_post(TB.posts(spark, folder), TB.texts(spark, folder))


def place_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt city names among the places that authors typed, and the names they stand for."""
    return PL.place_name_variants(TB.table(spark, folder, "typed_places"))


def text_country_classifier(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    return LR.text_country_classifier(TB.posts(spark, folder), TB.texts(spark, folder), country)


def infer_missing_country(spark: SparkSession, folder: str) -> DataFrame:
    return LR.infer_missing_country(TB.posts(spark, folder))


# Jobs that write.  Each run gets a fresh folder under the session's shared
# checkpoint folder; the returned DataFrame reads back what the run wrote.

def _job(spark: SparkSession, purpose: str, country: str = "in", label: str = "india") -> JB.CorpusJob:
    return JB.CorpusJob(spark, new_work_dir(spark, purpose), country, label)


def regional_corpus(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    """Run the corpus job over every daily batch; returns the corpus rows it wrote."""
    job = _job(spark, "corpus", country, label)
    done = job.run(_daily(spark, folder), TB.posts(spark, folder), TB.texts(spark, folder))
    return job.corpus(done)


def date_range_run(spark: SparkSession, folder: str, start: str = M.DEFAULT_START, end: str = M.DEFAULT_END,
                   include_update: bool = False) -> DataFrame:
    """Run the job for an inclusive date range (and optionally the update batch); returns their summary rows."""
    job = _job(spark, "date-range")
    manifest = M.scan_extra_batch(spark, TB.batch_files(spark, folder), start, end, include_update)
    posts = TB.posts(spark, folder)
    cols = posts.columns
    if include_update:
        posts = posts.unionByName(job.read_lines(J.data_lines(TB.post_lines(spark, folder))).select(*cols))
    job.run(manifest, posts, TB.texts(spark, folder))
    names = [r[0] for r in manifest.select("file_name").collect()]
    return job.summary(names)


def update_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Process the undated update batch like a day; returns its corpus rows."""
    job = _job(spark, "update-batch")
    posts = job.read_lines(J.data_lines(TB.post_lines(spark, folder)))
    manifest = spark.range(1).select(F.lit(TB.UPDATE_BATCH).alias("file_name"))
    done = job.run(manifest, posts, TB.texts(spark, folder))
    return job.corpus(done)


def _stored_merged(spark: SparkSession, folder: str) -> DataFrame:
    return MC.type_merged_rows(TB.merged_checkpoint(spark, folder))


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the stopped job from its stage log and merged checkpoint; returns the corpus rows written now."""
    job = _job(spark, "restart")
    done = job.run(_daily(spark, folder), TB.posts(spark, folder), TB.texts(spark, folder),
                   stage_log=TB.stage_runs(spark, folder), stored_merged=_stored_merged(spark, folder))
    return job.corpus(done)


def resume_after_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the daily batches that earlier runs left unmerged, with the text records their lookups stored."""
    job = _job(spark, "after-lookup")
    log = TB.stage_runs(spark, folder)
    unmerged = _daily(spark, folder).join(ST.completed_batches(log, "merge"), "file_name", "left_anti")
    done = job.run(unmerged, TB.posts(spark, folder), TB.texts(spark, folder), stage_log=log.where("stage = 'hydrate'"),
                   stored_lookups=TB.table(spark, folder, "stored_lookups"))
    return job.corpus(done)


def corpus_of_archives(spark: SparkSession, archives: str, batch_files: DataFrame, texts: DataFrame, root: str) -> DataFrame:
    """Run the whole job from a folder of zip archives into ``root``; returns the stored corpus.

    Every batch of ``batch_files`` gets a summary row, also those without an archive.
    """
    job = JB.CorpusJob(spark, root)
    work = job.plan(batch_files)
    pending = sorted(work["resume"] + work["fresh"])
    if pending:
        wanted = batch_files.where(F.col("file_name").isin(pending))
        job.run(wanted, job.read_lines(job.copy_lines(AR.read_archive_lines(spark, archives, wanted))), texts)
    return job.corpus()


def corpus_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the corpus with the update batch's locations; returns which rows that keeps, adds and removes."""
    job = _job(spark, "corrected")
    updates = job.read_lines(J.data_lines(TB.post_lines(spark, folder)))
    changes = job.store("changes", CR.corpus_changes(TB.posts(spark, folder), updates, TB.texts(spark, folder)), batches=None)
    K.write_csv(changes.where("change != 'removed'").select("tweet_id", "full_text", "is_user_india_based", "file_name"), job.path("cleaned"))
    return changes


def uncoded_india_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows that the country filter misses: posts naming an Indian state without a country code."""
    posts = J.as_posts(J.scan_jsonl(TB.table(spark, folder, "archive_lines")))
    return CR.uncoded_corpus(posts, TB.texts(spark, folder))


def resume_from_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the stored merged rows and write their corpus, without rereading posts or texts."""
    job = _job(spark, "resume")
    merged = _stored_merged(spark, folder)
    batches = sorted(r[0] for r in merged.select("file_name").distinct().collect())
    job.clean_stage(merged, batches)
    job.mark(batches, ["clean"])
    return job.corpus(batches)


def resume_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the job once its merged CSV files are written, then finish the corpus from these files in a new job."""
    first, second = _job(spark, "stopped"), _job(spark, "from-csv")
    posts, texts = TB.posts(spark, folder), TB.texts(spark, folder)
    batches = sorted(r[0] for r in _daily(spark, folder).select("file_name").collect())
    first.select_stage(posts, batches)
    first.lookup_stage(texts, batches)
    first.merge_stage(texts, batches)
    return second.corpus(second.resume_from_csv(first.path("merged_csv")))


def reuse_hydrated(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    """Selected ids of daily batches whose lookup has not completed (failed lookups are redone)."""
    pending = _daily(spark, folder).select("file_name").join(
        ST.completed_batches(TB.stage_runs(spark, folder), "hydrate"), "file_name", "left_anti")
    posts = TB.posts(spark, folder).select("file_name", "seq", "tweet_id", "tweet_locations")
    sel = C.selected_posts(posts, country).where(F.col("tweet_id").isNotNull())
    return sel.join(F.broadcast(pending), "file_name", "left_semi").select("file_name", "tweet_id").distinct()


def sink_id_list(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    """Write each batch's selected ids as a header-less text list; returns what was written."""
    job = _job(spark, "ids")
    posts = TB.posts(spark, folder).select("file_name", "seq", "tweet_id", "tweet_locations")
    K.write_id_list(C.selected_posts(posts, country), job.path("ids"))
    if not K.exists(spark, job.path("ids")):
        return spark.createDataFrame([], "file_name string, tweet_id string")
    # Read as one-column CSV: unlike the text reader, it takes a folder without any batch.
    back = spark.read.schema("value string, file_name string").csv(job.path("ids"))
    return back.select("file_name", F.col("value").alias("tweet_id"))


def sink_merged(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    """Write the merged rows per batch as a typed checkpoint and a CSV export; returns the checkpoint."""
    job = _job(spark, "merged", country, label)
    merged = job.store("merged", merge_content(spark, folder, country, label), batches=None)
    K.write_csv(merged, job.path("merged_csv"), compression="gzip")
    return merged


def sink_cleaned(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    """Write the corpus of daily batches whose clean stage has not completed; returns what was written."""
    job = _job(spark, "cleaned", country, label)
    pending = _daily(spark, folder).select("file_name").join(
        ST.completed_batches(TB.stage_runs(spark, folder), "clean"), "file_name", "left_anti")
    names = sorted(r[0] for r in pending.collect())
    posts = TB.posts(spark, folder).where(F.col("file_name").isin(names))
    corpus = C.regional_corpus(posts, TB.texts(spark, folder), country, label)
    K.write_csv(corpus.select("tweet_id", "full_text", f"is_user_{label}_based", "file_name"), job.path("cleaned"))
    job.mark(names, ["clean"])
    return job.corpus(names)


def sink_summary(spark: SparkSession, folder: str, country: str = "in", label: str = "india") -> DataFrame:
    """Append summary rows of daily batches without a completed summary; returns the appended rows."""
    job = _job(spark, "summary", country, label)
    pending = _daily(spark, folder).join(
        ST.completed_batches(TB.stage_runs(spark, folder), "summary"), "file_name", "left_anti")
    rows = S.batch_summary(pending, TB.posts(spark, folder), TB.texts(spark, folder), country, label)
    K.append_summary(rows, job.path("summary"))
    return job.summary()


def merge_corpus(spark: SparkSession, folder: str, start: str = "2020-02-06", end: str = "2020-02-20") -> DataFrame:
    """Replace whole batches of the stored corpus with a fresh run's rows for a date range."""
    job = _job(spark, "merge-corpus")
    stored = C.clean_corpus(_stored_merged(spark, folder))
    K.write_parquet(stored, job.path("corpus"))
    days = M.scan_date_range(spark, TB.batch_files(spark, folder), start, end).select("file_name")
    names = sorted(r[0] for r in days.collect())
    posts = TB.posts(spark, folder).where(F.col("file_name").isin(names))
    incoming = C.regional_corpus(posts, TB.texts(spark, folder))
    K.replace_batches(spark, job.path("corpus"), incoming, names)
    return spark.read.parquet(job.path("corpus")).select("file_name", "tweet_id", "full_text", "is_user_india_based")


def corpus_by_author_country(spark: SparkSession, folder: str, country: str = "in") -> DataFrame:
    """Corpus rows per batch and author country code."""
    return C.corpus_by_author_country(TB.posts(spark, folder), TB.texts(spark, folder), country)


def weekly_rising_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus terms whose share of rows rose most from one week to the next."""
    return TM.weekly_rising_terms(corpus_rows(spark, folder))


def summary_from_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows of batches resumed from stored merged rows, from the post counts stored beside them.

    Copies of a chunk's counts count once.  The rows are appended to the cumulative summary.
    """
    names = list(summary_names("india"))
    chunks = TB.table(spark, folder, "merged_counts").dropDuplicates(["chunk_id"])
    posts = chunks.groupBy("file_name").agg(F.sum("posts").alias(names[0]), F.sum("india_posts").alias(names[1]),
                                            F.sum(F.col("posts") - F.col("india_posts")).alias(names[2]))
    has_text = F.coalesce(F.col("full_text") != "", F.lit(False))
    texts = TB.merged_checkpoint(spark, folder).groupBy("file_name").agg(F.count_if(has_text).alias(names[3]), F.count_if(~has_text).alias(names[4]))
    author = F.col("is_user_india_based")
    corpus = C.clean_corpus(_stored_merged(spark, folder)).groupBy("file_name").agg(
        F.count_if(author == 1).alias(names[5]), F.count_if(author == 0).alias(names[6]))
    rows = posts.join(texts, "file_name", "left").join(corpus, "file_name", "left").fillna(0, names).select("file_name", *names)
    return K.append_summary(rows, _job(spark, "stored-summary").path("summary"))


def purge_deleted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored corpus without posts that a fresh text lookup no longer finds.

    The removed ids are recorded per batch, without their text.  Rows without an id count as deleted.
    """
    job = _job(spark, "purge")
    corpus = C.clean_corpus(_stored_merged(spark, folder))
    found = TB.texts(spark, folder).select(F.col("id").alias("tweet_id")).distinct()
    kept = job.store("corpus", corpus.join(found, "tweet_id", "left_semi").select(*corpus.columns), batches=None)
    K.write_parquet(corpus.join(found, "tweet_id", "left_anti").select("tweet_id", "file_name").distinct(), job.path("removed"))
    return kept
