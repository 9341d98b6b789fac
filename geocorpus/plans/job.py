"""The incremental corpus job: stage tables, done markers, skip / resume / fresh.

Layout under the job's root folder (all tables partitioned by ``file_name``, except counts and markers):

==============  =========================================================
``lines``       raw lines copied out of zip archives, if the run starts from these (Parquet, a folder for each run, no partitions)
``parsed``      raw lines parsed to posts or reasons (Parquet), if the run starts from raw lines
``quarantine``  raw lines that could not become posts (Parquet)
``selected``    the selected posts, deduplicated and flattened (Parquet)
``ids``         selected post ids, text, one per line (no header)
``post_counts`` posts and mentioning posts per batch
``hydrated``    text records looked up per batch (Parquet)
``merged``      selected posts joined to their text, typed (Parquet)
``merged_csv``  the same rows as gzipped CSV, nested values as JSON, unless ``export_csv`` is off
``cleaned``     the corpus: ``tweet_id, full_text, is_user_<label>_based`` CSV
``summary``     the cumulative summary CSV (appended, one row per batch)
``done``        completion markers (``file_name``, ``stage``, ``finished_at``)
==============  =========================================================

A stage's marker is appended only after its writes are committed, and no stage
runs again for a batch that has its marker.  So a run that stops anywhere is
simply rerun: finished batches are skipped, merged ones go on from their
merged rows, looked-up ones from their stored text records, the rest run
fresh.  All batches of one run go through one plan per stage, never a driver
loop over batches; the driver only sees the batch list.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocorpus.llm.hot_keys import likely_in
from geocorpus.operators import corpus as C
from geocorpus.operators.locations import refine
from geocorpus.operators.summary import _flagged_deduped, _zero_fill, post_counts
from geocorpus.schemas import NESTED_LOCATIONS, POSTS, author_flag, summary_names
from geocorpus.session import settings
from geocorpus.sinks import batches as K
from geocorpus.sources import jsonl as J
from geocorpus.sources.merged_csv import read_merged_csv

DONE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("stage", T.StringType()),
                            T.StructField("finished_at", T.TimestampType())])


LINES_BYTES = 16 << 20  # of compressed lines that one task reads at a time


def _has(stage: str) -> F.Column:
    return F.coalesce(F.array_contains("d", F.lit(stage)), F.lit(False))


@dataclass
class CorpusJob:
    """One corpus job rooted at a folder, for one country."""

    spark: SparkSession
    root: str
    country: str = "in"
    label: str = "india"
    export_csv: bool = True

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # Markers -------------------------------------------------------------

    def markers(self) -> DataFrame:
        if not K.exists(self.spark, self.path("done")):
            return self.spark.createDataFrame([], DONE_SCHEMA)
        return self.spark.read.schema(DONE_SCHEMA).parquet(self.path("done"))

    def mark(self, batches: list[str], stages: list[str]) -> None:
        """Append completion markers for ``stages`` of ``batches`` (after their writes committed)."""
        if not batches:
            return
        names = self.spark.createDataFrame([(b,) for b in batches], "file_name string")
        rows = names.select("file_name", F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"),
                            F.current_timestamp().alias("finished_at"))
        K.append_parquet(rows, self.path("done"))

    def marked(self, stage: str, batches: list[str]) -> list[str]:
        """Those of ``batches`` for which this job itself has finished ``stage``."""
        rows = self.markers().where(F.col("stage") == stage).select("file_name").distinct().collect()
        return sorted({r[0] for r in rows} & set(batches))

    def completions(self, stage_log: DataFrame | None = None) -> DataFrame:
        """(file_name, stage) pairs completed by this job or by runs in ``stage_log``."""
        own = self.markers().select("file_name", "stage")
        if stage_log is not None:
            ok = (F.col("status") == F.lit("ok")) & F.col("finished_at").isNotNull()
            own = own.unionByName(stage_log.where(ok).select("file_name", "stage"))
        return own.distinct()

    def plan(self, manifest: DataFrame, stage_log: DataFrame | None = None) -> dict[str, list[str]]:
        """Split the manifest's batches into skip / resume / fresh (the only collect: one row per batch)."""
        done = self.completions(stage_log).groupBy("file_name").agg(F.collect_set("stage").alias("d"))
        m = manifest.select("file_name").distinct().join(done, "file_name", "left")
        action = (F.when(_has("summary") | _has("clean"), "skip").when(_has("merge"), "resume")
                  .otherwise("fresh"))
        out: dict[str, list[str]] = {"skip": [], "resume": [], "fresh": []}
        for r in m.select("file_name", action.alias("a")).collect():
            out[r["a"]].append(r["file_name"])
        for v in out.values():
            v.sort()
        return out

    # Stages --------------------------------------------------------------

    def copy_lines(self, lines: DataFrame) -> DataFrame:
        """Store raw lines as they come and read them back in small parts.

        One task has to read an archive, however large.  It passes the lines on like this without gathering them, and
        many tasks go on from there.
        """
        path = f"{self.path('lines')}/{uuid.uuid4().hex}"
        lines.write.option("compression", "zstd").option("parquet.block.size", LINES_BYTES).parquet(path)
        return self.spark.read.schema(lines.schema).parquet(path)

    def read_lines(self, lines: DataFrame) -> DataFrame:
        """Posts of raw batch lines (``file_name, member, line_no, line``), each parsed once.

        Lines that are not posts go to the ``quarantine`` table with their reason.
        """
        parsed = self.store("parsed", J.parse_lines(lines), batches=None)
        bad = parsed.where(F.col("reason").isNotNull()).select("member", "line_no", "line", "reason", "file_name")
        K.write_parquet(bad, self.path("quarantine"))
        return J.as_posts(parsed.where(F.col("reason").isNull()).withColumnRenamed("line_no", "seq"))

    def select_stage(self, posts: DataFrame, batches: list[str]) -> None:
        """Store the selected posts of ``batches``, their id list and their post counts."""
        if not batches:
            return
        posts = posts.where(F.col("file_name").isin(batches))
        selected = self.store("selected", refine(K.by_batch(C.selected_posts(posts, self.country)), self.country, self.label), batches, grouped=True)
        K.write_id_list(selected, self.path("ids"))
        total, specific, outside = summary_names(self.label)[:3]
        # Every distinct id is one post, whatever row of it was kept; only the two key columns are read again.
        ids = posts.select("file_name", "tweet_id").distinct().groupBy("file_name").agg(F.count(F.lit(1)).alias(total))
        mentioning = selected.groupBy("file_name").agg(F.count(F.lit(1)).alias(specific))
        counts = ids.join(mentioning, "file_name", "left").fillna(0, [specific])
        K.append_parquet(counts.withColumn(outside, F.col(total) - F.col(specific)).coalesce(1), self.path("post_counts"))
        self.mark(batches, ["filter"])

    def lookup_stage(self, texts: DataFrame, batches: list[str], stored_lookups: DataFrame | None = None,
                     looked_up: list[str] | None = None) -> None:
        """Store the text records of the selected posts of ``batches``.

        The batches in ``looked_up`` take theirs from ``stored_lookups`` (``file_name, id, ...``), where an
        earlier run left them, and are not looked up in ``texts``.
        """
        if not batches:
            return
        earlier = sorted(set(looked_up or []) & set(batches))
        ids = self.stored_selection(batches).where(F.col("tweet_id").isNotNull()).select("file_name", F.col("tweet_id").alias("id")).distinct()
        found = ids.where(~F.col("file_name").isin(earlier)).join(likely_in(texts, ids, "id"), "id").select("file_name", *texts.columns)
        if earlier:
            reused = stored_lookups.where(F.col("file_name").isin(earlier)).join(ids, ["file_name", "id"], "left_semi")
            found = found.unionByName(reused, allowMissingColumns=True)
        K.write_parquet(found, self.path("hydrated"))
        self.mark(batches, ["hydrate"])

    def merge_stage(self, texts: DataFrame, batches: list[str]) -> None:
        """Join the selected posts of ``batches`` to their stored text records, which have the columns of ``texts``."""
        if not batches:
            return
        kept = T.StructType([*texts.schema.fields, T.StructField("file_name", T.StringType())])
        hydrated = self.spark.read.schema(kept).parquet(self.path("hydrated")).where(F.col("file_name").isin(batches))
        selected = self.stored_selection(batches)
        columns = C.merge_content(selected, hydrated, batch_keyed=True).columns
        # What follows from the nested locations is derived again after the join, so that they are moved only once.
        posts = selected.withColumnsRenamed({f"{name}_raw": name for name in NESTED_LOCATIONS}).select(*POSTS.fieldNames())
        # Both sides are divided by batch before the join, so that the wider joined rows are written where they arise.
        parts = K.count_parts(posts, hydrated)
        joined = C.merge_content(K.in_parts(posts, "tweet_id", parts, "__part"), K.in_parts(hydrated, "id", parts, "__part").hint("merge"),
                                 batch_keyed=True, part="__part").sortWithinPartitions("file_name")
        with settings(self.spark, K.JOIN_IN_PARTS):
            merged = self.store("merged", refine(joined, self.country, self.label).select(*columns), batches, grouped=True)
        if self.export_csv:
            K.write_csv(merged, self.path("merged_csv"), grouped=True, compression="gzip")
        self.mark(batches, ["merge"])

    def stored_selection(self, batches: list[str]) -> DataFrame:
        """The selected posts of ``batches`` as ``select_stage`` stored them."""
        none = refine(self.spark.createDataFrame([], POSTS), self.country, self.label)
        return self.spark.read.schema(none.schema).parquet(self.path("selected")).select(*none.columns).where(F.col("file_name").isin(batches))

    def store(self, name: str, rows: DataFrame, batches: list[str] | None, grouped: bool = False) -> DataFrame:
        """Write a stage table and read the batches' rows (all if None) back; none if the stage selected nothing."""
        K.write_parquet(rows, self.path(name), grouped)
        back = self.spark.read.schema(rows.schema).parquet(self.path(name)).select(*rows.columns)
        return back if batches is None else back.where(F.col("file_name").isin(batches))

    def merged_rows(self, batches: list[str]) -> DataFrame:
        columns = f"file_name string, tweet_id bigint, full_text string, {author_flag(self.label)} int"
        if not batches:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(self.path("merged")).where(F.col("file_name").isin(batches))

    def clean_stage(self, merged: DataFrame, batches: list[str]) -> None:
        """Clean the merged rows, which come from files of one batch each, once and write the corpus of ``batches``."""
        if not batches:
            return
        corpus = C.clean_corpus(merged.select("file_name", "tweet_id", "full_text", author_flag(self.label)), self.label)
        K.write_csv(corpus.select("tweet_id", "full_text", author_flag(self.label), "file_name"), self.path("cleaned"), grouped=True)

    def resume_from_csv(self, merged_csv: str) -> list[str]:
        """Write the corpus of all batches in a folder of merged CSV files, from these files alone; returns the batches.

        The files may come from this job's ``merged_csv`` table or from elsewhere (see ``read_merged_csv``).
        """
        rows = read_merged_csv(self.spark, merged_csv, {"tweet_id": "bigint", "full_text": "string", author_flag(self.label): "int"})
        batches = sorted(r[0] for r in rows.select("file_name").distinct().collect())
        self.clean_stage(rows, batches)
        self.mark(batches, ["clean"])
        return batches

    def corpus(self, batches: list[str] | None = None) -> DataFrame:
        return K.read_corpus_csv(self.spark, self.path("cleaned"), batches).withColumnRenamed(
            "is_user_india_based", author_flag(self.label))

    def post_counts(self, posts: DataFrame, batches: list[str]) -> DataFrame:
        """Post counts of ``batches``: stored with the merged stage where this job
        merged them, recomputed from ``posts`` only for the others."""
        stored_path = self.path("post_counts")
        have: list[str] = []
        parts = []
        if K.exists(self.spark, stored_path):
            columns = ", ".join(["file_name string", *(f"{n} bigint" for n in summary_names(self.label)[:3])])
            stored = self.spark.read.schema(columns).parquet(stored_path).where(F.col("file_name").isin(batches))
            stored = stored.dropDuplicates(["file_name"])  # a repeated stage appends the same counts again
            have = sorted(r[0] for r in stored.select("file_name").distinct().collect())
            parts.append(stored.select("file_name", *summary_names(self.label)[:3]))
        rest = [b for b in batches if b not in have]
        if rest or not parts:
            fresh = _flagged_deduped(posts.where(F.col("file_name").isin(rest)), self.country, self.label)
            parts.append(post_counts(fresh, self.label))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def summary_stage(self, manifest: DataFrame, posts: DataFrame, merged: DataFrame, batches: list[str]) -> DataFrame:
        """Summary rows of ``batches`` from the stored stages; appended once per batch."""
        names = list(summary_names(self.label))
        todo = manifest.where(F.col("file_name").isin(batches)).select("file_name").distinct()
        counts = self.post_counts(posts, batches)
        cov = merged.groupBy("file_name").agg(F.count("full_text").alias(names[3]),
                                              F.count_if(F.col("full_text").isNull()).alias(names[4]))
        flag = F.col(author_flag(self.label))
        auth = self.corpus(batches).groupBy("file_name").agg(F.count_if(flag == 1).alias(names[5]),
                                                             F.count_if(flag == 0).alias(names[6]))
        rows = _zero_fill(todo, [counts, cov, auth], names, False)
        return K.append_summary(rows, self.path("summary"))

    def summary(self, batches: list[str] | None = None) -> DataFrame:
        names = list(summary_names(self.label))
        schema = T.StructType([T.StructField("file_name", T.StringType())] +
                              [T.StructField(n, T.LongType()) for n in names])
        df = K.read_summary(self.spark, self.path("summary"), schema)
        return df if batches is None else df.where(F.col("file_name").isin(batches))

    # The run -------------------------------------------------------------

    def run(self, manifest: DataFrame, posts: DataFrame, texts: DataFrame, stage_log: DataFrame | None = None,
            stored_merged: DataFrame | None = None, stored_lookups: DataFrame | None = None) -> list[str]:
        """Process every pending batch of ``manifest``; returns the batches processed.

        ``stage_log`` tells what earlier runs in other folders completed.  Their typed merged rows
        (``stored_merged``) and text records (``stored_lookups``) are used for the batches whose merge or
        lookup it shows as completed; without these tables such batches run fresh.
        """
        work = self.plan(manifest, stage_log)
        processed = sorted(work["resume"] + work["fresh"])
        if not processed:
            return []
        merged_here = self.marked("merge", processed)
        merged_before = sorted(set(work["resume"]) - set(merged_here)) if stored_merged is not None else []
        fresh = sorted(set(processed) - set(merged_here) - set(merged_before))
        self.select_stage(posts, sorted(set(fresh) - set(self.marked("filter", fresh))))
        looked_up = []
        if stored_lookups is not None and stage_log is not None:
            log = self.completions(stage_log).where(F.col("stage") == "hydrate")
            looked_up = sorted({r[0] for r in log.select("file_name").collect()} & set(fresh))
        self.lookup_stage(texts, sorted(set(fresh) - set(self.marked("hydrate", fresh))), stored_lookups, looked_up)
        self.merge_stage(texts, fresh)
        columns = ["file_name", "tweet_id", "full_text", author_flag(self.label)]
        merged = self.merged_rows(sorted(merged_here + fresh)).select(*columns)
        if merged_before:
            merged = merged.unionByName(K.by_batch(stored_merged.where(F.col("file_name").isin(merged_before)).select(*columns)))
        self.clean_stage(merged, processed)
        self.summary_stage(manifest, posts, merged, processed)
        self.mark(processed, ["clean", "summary"])
        return processed
