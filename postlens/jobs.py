"""Each analysis bound to a data folder: ``job(spark, data_dir) -> DataFrame``.

A data folder holds the archive's tables as Parquet (see
:mod:`postlens.sources.tables`). The jobs read them, apply the typed schema
and call the analysis functions; they return lazy DataFrames and run no
action unless the job itself must write (ingest, export, merges, streams).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import (
    activity, approx, demand, graph, models, posts, quality, response, routing, sampling, search, similarity, standing,
    tag_links, tag_totals, tags, threads, versions,
)
from postlens.schema import posts_schema_rows, typed_posts
from postlens.plans import ingest, report
from postlens.streaming import alerts, live
from postlens.sources import dump, sinks
from postlens.sources.tables import (
    Stage, read_dump_lines, read_post_deltas, read_post_fields, read_typed_posts, read_typed_posts_with_text,
)
from postlens.workspace import run_folder


def question_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.question_count(read_typed_posts(spark, data_dir))


def answer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.answer_count(read_typed_posts(spark, data_dir))


def distinct_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.distinct_user_count(read_typed_posts(spark, data_dir))


def answered_question_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.answered_question_count(read_typed_posts(spark, data_dir))


def most_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.most_viewed(read_typed_posts(spark, data_dir))


def unanswered_most_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.unanswered_most_viewed(read_typed_posts(spark, data_dir))


def posts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.posts_by_type(read_typed_posts(spark, data_dir))


def question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.question_tags(read_typed_posts(spark, data_dir))


def user_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.user_post_counts(read_typed_posts(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.top_contributors(read_typed_posts(spark, data_dir))


def apply_post_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_posts(read_post_fields(spark, data_dir))


def posts_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_schema_rows(read_typed_posts(spark, data_dir))


def accepted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.accepted_pairs(read_typed_posts(spark, data_dir))


def response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.response_times(read_typed_posts(spark, data_dir))


def response_times_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.response_times(read_typed_posts(spark, data_dir), response.LITERAL_SHIFT_ZONES)


def response_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.response_histogram(read_typed_posts(spark, data_dir))


def response_histogram_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.response_histogram(read_typed_posts(spark, data_dir), k=None)


def response_time_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.response_time_by_tag(read_typed_posts(spark, data_dir))


def self_accepted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.self_accepted_answers(read_typed_posts(spark, data_dir))


def response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.response_time_quantiles(read_typed_posts(spark, data_dir))


def response_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.response_by_hour_of_day(read_typed_posts(spark, data_dir))


def weekly_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return response.weekly_response_times(read_typed_posts(spark, data_dir))


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_activity(read_typed_posts(spark, data_dir))


def weekly_activity_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_activity(read_typed_posts(spark, data_dir), zone=activity.REPORT_ZONE)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_activity(read_typed_posts(spark, data_dir))


def posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.posting_hour_profile(read_typed_posts(spark, data_dir))


def edit_lag_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.edit_lag_by_type(read_typed_posts_with_text(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_active_users(read_typed_posts(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_cohort_retention(read_typed_posts(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.yearly_summary(read_typed_posts(spark, data_dir))


def late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_posts(read_typed_posts(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_counts(read_typed_posts(spark, data_dir))


def popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.popular_tags(read_typed_posts(spark, data_dir))


def popular_tag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.popular_tag_combinations(read_typed_posts_with_text(spark, data_dir))


def tag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_words(read_typed_posts_with_text(spark, data_dir))


def post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.post_tags(read_typed_posts(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_cooccurrence(read_typed_posts(spark, data_dir))


def weekly_tag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.weekly_tag_trend(read_typed_posts(spark, data_dir))


def tag_acceptance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_acceptance_rate(read_typed_posts(spark, data_dir))


def tag_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_view_stats(read_typed_posts(spark, data_dir))


def tags_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tags_per_question(read_typed_posts(spark, data_dir))


def view_quantiles_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.view_quantiles_by_tag(read_typed_posts(spark, data_dir))


def lenient_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.lenient_cast_failures(read_post_fields(spark, data_dir))


def duplicate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_post_ids(read_post_fields(spark, data_dir))


def accepted_answer_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_answer_issues(read_typed_posts(spark, data_dir))


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.dedupe_posts(read_post_fields(spark, data_dir))


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the base export's posts, merge every snapshot export into them (a
    second merge of the same exports is a no-op), and read them back."""
    table = f"{run_folder(spark, 'upsert_snapshots')}/table"
    versions.create_stored_posts(read_post_fields(spark, data_dir), table)
    deltas = read_post_deltas(spark, data_dir)
    versions.merge_snapshots(deltas, table)
    versions.merge_snapshots(deltas, table)
    return versions.stored_posts(spark, table)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.snapshot_changes(read_post_fields(spark, data_dir), read_post_deltas(spark, data_dir))


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.post_history(read_post_fields(spark, data_dir), read_post_deltas(spark, data_dir))


def sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_posts(read_post_fields(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_sample(read_post_fields(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_users(read_typed_posts(spark, data_dir))


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_weekly_active_users(read_typed_posts(spark, data_dir))


def approx_popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_popular_tags(read_typed_posts(spark, data_dir))


def _dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dump_lines(spark, data_dir).select("file", "line_no", "text", "line_id")


def scan_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump.scan_xml_records(_dump_lines(spark, data_dir))


def parse_xml_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump.parse_xml_attributes(_dump_lines(spark, data_dir))


def split_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump.split_bad_records(_dump_lines(spark, data_dir))


def xml_attribute_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump.xml_attribute_inventory(_dump_lines(spark, data_dir))


def prepare_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump into a fresh typed table (rejects written beside it)."""
    folder = run_folder(spark, "prepare_posts")
    return ingest.prepare_posts(_dump_lines(spark, data_dir), f"{folder}/posts", f"{folder}/rejects")


def prepare_posts_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "prepare_posts_literal")
    return ingest.prepare_posts_literal(_dump_lines(spark, data_dir), f"{folder}/posts")


def extract_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "extract_subset")
    return ingest.extract_subset(_dump_lines(spark, data_dir), "line_id", f"{folder}/subset")


def export_posts_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "export_posts_xml")
    return ingest.export_posts_xml(read_post_fields(spark, data_dir), f"{folder}/xml", f"{folder}/rejects")


def write_posts_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "write_posts_partitioned")
    return sinks.write_posts_partitioned(read_typed_posts(spark, data_dir), f"{folder}/posts")


def _streamed(data_dir: str, table: str) -> str:
    """A table's path as a glob pattern: as such a stream can read a single file
    as well as a folder of part files."""
    return f"{data_dir}/{table}.parque[t]"


def _stream_job(fn, name: str, table: str = "post_fields"):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(spark, _streamed(data_dir, table), run_folder(spark, name))

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


stream_post_counts = _stream_job(live.stream_post_counts, "stream_post_counts")
stream_weekly_activity = _stream_job(live.stream_weekly_activity, "stream_weekly_activity")
stream_popular_tags = _stream_job(live.stream_popular_tags, "stream_popular_tags")
stream_user_activity = _stream_job(live.stream_user_activity, "stream_user_activity")
stream_dedupe_posts = _stream_job(live.stream_dedupe_posts, "stream_dedupe_posts")
stream_user_sessions = _stream_job(live.stream_user_sessions, "stream_user_sessions")
stream_response_times = _stream_job(live.stream_response_times, "stream_response_times")
stream_response_histogram = _stream_job(live.stream_response_histogram, "stream_response_histogram")
stream_late_posts = _stream_job(live.stream_late_posts, "stream_late_posts")


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.stream_snapshot_upsert(
        spark, read_post_fields(spark, data_dir), _streamed(data_dir, "post_deltas"),
        run_folder(spark, "stream_snapshot_upsert"),
    )


def tag_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.tag_graph_components(read_typed_posts(spark, data_dir))


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.tag_rank(read_typed_posts(spark, data_dir))


def answerer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.answerer_rank(read_typed_posts(spark, data_dir))


def title_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.title_near_duplicates(read_typed_posts(spark, data_dir))


def acceptance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.acceptance_model(read_typed_posts(spark, data_dir))


def view_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.view_count_model(read_typed_posts(spark, data_dir))


def tag_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.tag_suggestion_model(read_typed_posts(spark, data_dir))


def user_interest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.user_interest_clusters(read_typed_posts(spark, data_dir))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis over post_fields saved under a fresh report folder."""
    return report.analysis_report(read_post_fields(spark, data_dir), run_folder(spark, "analysis_report"))


def dump_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subset of the dump (10,000,000-byte budget), ingested, then reported."""
    return report.dump_to_report(_dump_lines(spark, data_dir), "line_id", run_folder(spark, "dump_to_report"))


def owner_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.owner_tenure(read_typed_posts(spark, data_dir))


def score_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.score_by_tag(read_typed_posts(spark, data_dir))


def _archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump's posts with their parents, parsed once and stored for the analysis."""
    path = f"{run_folder(spark, 'archive_posts')}/posts"
    posts = ingest.archive_posts(read_dump_lines(spark, data_dir).select("file", "line_no", "text"))
    posts.select("id", "post_type_id", "parent_id", "creation_date", "score", "owner_user_id", "tags", "answer_count").write.parquet(path)
    return spark.read.parquet(path)


def first_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.first_answer_times(_archive_posts(spark, data_dir))


def answers_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.answers_per_question(_archive_posts(spark, data_dir))


def answer_score_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.answer_score_by_tag(_archive_posts(spark, data_dir))


def tag_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.tag_experts(_archive_posts(spark, data_dir))


def unanswered_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.unanswered_survival(_archive_posts(spark, data_dir))


def question_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question with its answers, stored as JSON."""
    posts = ingest.archive_posts(_dump_lines(spark, data_dir), "line_id")
    return threads.write_threads(threads.question_threads(posts), f"{run_folder(spark, 'question_threads')}/threads")


def rising_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.rising_questions(read_post_fields(spark, data_dir), read_post_deltas(spark, data_dir))


def suggest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing answers for the questions that nobody has answered."""
    posts = ingest.archive_posts(_dump_lines(spark, data_dir), "line_id")
    return search.suggest_answers(posts, Stage(spark, "suggest_answers"))


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely answerers, for the questions of every fifth answer by id."""
    posts = ingest.archive_posts(_dump_lines(spark, data_dir), "line_id")
    return routing.route_questions(posts, F.col("id") % 5 == 0, Stage(spark, "route_questions"))


def owner_standing_at_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question with its asker's earlier posts and their score."""
    return standing.owner_standing_at_question(typed_posts(versions.dedupe_posts(read_post_fields(spark, data_dir))))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, owners and scores by year, post type and tag, with every subtotal."""
    posts = ingest.archive_posts(_dump_lines(spark, data_dir), "line_id")
    return standing.activity_cube(posts, Stage(spark, "activity_cube"))


def open_question_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each tag's questions wait for an answer, by week."""
    return demand.open_question_load(_archive_posts(spark, data_dir), Stage(spark, "open_question_load"))


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a tag was suddenly in demand."""
    return demand.tag_bursts(read_typed_posts(spark, data_dir), Stage(spark, "tag_bursts"))


def forecast_tag_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected questions per tag for the table's last eight weeks, from those before."""
    return demand.forecast_tag_demand(read_typed_posts(spark, data_dir), Stage(spark, "forecast_tag_demand"))


def tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that imply others."""
    return tag_links.tag_rules(read_typed_posts(spark, data_dir), Stage(spark, "tag_rules"))


def tag_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the companions of each tag are linked."""
    return tag_links.tag_triangles(read_typed_posts(spark, data_dir), Stage(spark, "tag_triangles"))


def refresh_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per tag after each snapshot export."""
    folder = run_folder(spark, "refresh_tag_totals")
    return tag_totals.refresh_tag_totals(read_post_fields(spark, data_dir), read_post_deltas(spark, data_dir), folder)


def stream_unanswered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions without an answer after a day, while the dump's posts stream in."""
    folder = run_folder(spark, "stream_unanswered_alerts")
    posts = ingest.archive_posts(read_dump_lines(spark, data_dir).select("file", "line_no", "text"))
    posts.select("id", "post_type_id", "parent_id", "creation_date", "title").repartition(4).write.parquet(f"{folder}/posts")
    return alerts.stream_unanswered_alerts(spark, f"{folder}/posts", f"{folder}/out", files_per_batch=2)
