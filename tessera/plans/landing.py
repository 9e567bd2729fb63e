"""Jobs over the landing folder as a whole and its posts, exports and log feed.

``landing_files`` holds one row per file: relative path, whole content and
arrival time.  Posts live at ``posts/YYYY/MM/DD/p<id>-<handle>@<topic>.txt``
and hold ``post_id:handle:body:lang``; log lines read
``timestamp level component message``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import text_after_last, token_from_end
from tessera.operators.columns import typed_view
from tessera.operators.ordering import zip_by_position
from tessera.sources.landing import feed_files, feed_lines
from tessera.sources.tables import read_table

# The record type of a loaded post: its topic id and its input text.
POST_RECORD = T.StructType([T.StructField("id", T.StringType()), T.StructField("input", T.StringType())])


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def load_posts(landing: DataFrame) -> DataFrame:
    """One row per non-empty post file: ``path``, topic ``id`` (after the last '@') and ``input``.

    ``input`` is the second ':'-separated token from the end of the content
    after trailing empty tokens are dropped (the only token if there is one).
    """
    posts = feed_files(landing, "posts").where(F.col("content") != "")
    out = posts.select("path", text_after_last(F.col("path"), "@").alias("id"),
                       token_from_end(F.col("content"), ":", 2).alias("input"))
    return typed_view(out, POST_RECORD)


def post_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every post file whole and derive its topic id from the path and its input text from the body."""
    return load_posts(_landing(spark, data_dir))


POST_FILES_LOAD_SQL = r"""
WITH p AS (
  SELECT path, content, regexp_replace(content, ':+$', '') AS t
  FROM landing_files WHERE starts_with(path, 'posts/') AND content <> ''),
s AS (SELECT path, content, t, string_split(t, ':') AS parts FROM p)
SELECT path, split_part(path, '@', -1) AS id,
       CASE WHEN t = '' THEN NULL ELSE parts[greatest(len(parts) - 1, 1)] END AS input
FROM s
"""


def posts_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of post files per topic token (the text after the last '@'), empty files included."""
    posts = feed_files(_landing(spark, data_dir), "posts")
    return posts.groupBy(text_after_last(F.col("path"), "@").alias("id")).agg(F.count(F.lit(1)).alias("posts"))


POSTS_TOPIC_COUNTS_SQL = """
SELECT split_part(path, '@', -1) AS id, count(*) AS posts FROM landing_files
WHERE starts_with(path, 'posts/') GROUP BY 1
"""


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level folder: file count, total UTF-8 bytes, first and last arrival."""
    lf = _landing(spark, data_dir)
    return lf.groupBy(F.substring_index("path", "/", 1).alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.octet_length("content")).cast("bigint").alias("bytes"),
        F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived"))


LANDING_INVENTORY_SQL = """
SELECT split_part(path, '/', 1) AS folder, count(*) AS files, sum(octet_length(encode(content)))::BIGINT AS bytes,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM landing_files GROUP BY 1
"""


def late_landing_files(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Dated files (posts and feed) that arrived ``min_days`` or more whole days after their path date."""
    lf = _landing(spark, data_dir).where(F.startswith("path", F.lit("posts/")) | F.startswith("path", F.lit("feed/")))
    parts = F.split("path", "/")
    path_date = F.try_to_date(F.concat_ws("/", F.get(parts, 1), F.get(parts, 2), F.get(parts, 3)), "yyyy/MM/dd")
    dated = lf.select("path", path_date.alias("path_date"), "arrived_at")
    late = F.timestamp_diff("DAY", F.col("path_date").cast("timestamp_ntz"), F.col("arrived_at")).cast("int")
    return dated.select("path", "path_date", "arrived_at", late.alias("days_late")).where(F.col("days_late") >= min_days)


LATE_LANDING_FILES_SQL = """
WITH d AS (
  SELECT path, TRY_CAST(strptime(split_part(path, '/', 2) || '/' || split_part(path, '/', 3) || '/' || split_part(path, '/', 4), '%Y/%m/%d') AS DATE) AS path_date, arrived_at
  FROM landing_files WHERE starts_with(path, 'posts/') OR starts_with(path, 'feed/'))
SELECT path, path_date, arrived_at, floor(epoch_us(arrived_at - path_date::TIMESTAMP) / 86400000000)::INT AS days_late
FROM d WHERE floor(epoch_us(arrived_at - path_date::TIMESTAMP) / 86400000000) >= 2
"""


def export_positional_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the i-th line of the names export with the i-th line of the numbers export.

    Each side is ordered by file path, then line number, and given a dense
    0-based position; the shorter side sets the length.
    """
    lf = _landing(spark, data_dir)
    names = feed_lines(feed_files(lf, "exports"), "exports/names").select("path", "line_no", F.col("line").alias("val1"))
    numbers = feed_lines(feed_files(lf, "exports"), "exports/numbers").select(
        F.col("path").alias("path2"), F.col("line_no").alias("line_no2"), F.col("line").alias("val2"))
    pairs = zip_by_position(names, numbers, ["path", "line_no"], ["path2", "line_no2"])
    return pairs.select("idx", "val1", "val2")


EXPORT_POSITIONAL_PAIRS_SQL = r"""
WITH lines AS (
  SELECT path, unnest(string_split(CASE WHEN ends_with(content, chr(10)) THEN content[1:-2] ELSE content END, chr(10))) AS line,
         generate_subscripts(string_split(CASE WHEN ends_with(content, chr(10)) THEN content[1:-2] ELSE content END, chr(10)), 1) AS line_no
  FROM landing_files WHERE starts_with(path, 'exports/') AND content <> ''),
a AS (SELECT row_number() OVER (ORDER BY path, line_no) - 1 AS idx, line AS val1 FROM lines WHERE starts_with(path, 'exports/names/')),
b AS (SELECT row_number() OVER (ORDER BY path, line_no) - 1 AS idx, line AS val2 FROM lines WHERE starts_with(path, 'exports/numbers/'))
SELECT a.idx::BIGINT AS idx, val1, val2 FROM a JOIN b ON a.idx = b.idx
"""


def feed_log_fields(landing: DataFrame) -> DataFrame:
    """Log lines split into ``ts, level, component, message`` (lines with fewer than four tokens dropped)."""
    lines = feed_lines(landing, "feed")
    tok = F.split(F.col("line"), " ", 4)
    return lines.where(F.size(tok) == 4).select(
        "path", "line_no", F.get(tok, 0).alias("ts"), F.get(tok, 1).alias("level"),
        F.get(tok, 2).alias("component"), F.get(tok, 3).alias("message"))


def feed_distinct_messages_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct message texts per log component (HyperLogLog++)."""
    fields = feed_log_fields(_landing(spark, data_dir))
    return fields.groupBy("component").agg(
        F.approx_count_distinct("message", rsd).cast("double").alias("distinct_messages"))


def error_incidents(landing: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Error lines joined into incidents: runs of one component's lines at most ``gap_seconds`` apart.

    Lines are counted per component and second first, so what is sorted for a
    component is bounded by the seconds that pass, not by the lines it writes.
    """
    pattern = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}) ERROR ([^ ]+)"
    seconds = (feed_lines(landing, "feed").where(F.col("line").rlike(pattern))
               .select(F.regexp_extract("line", pattern, 2).alias("component"), F.regexp_extract("line", pattern, 1).try_cast("timestamp_ntz").alias("at"))
               .where("at is not null").groupBy("component", "at").agg(F.count(F.lit(1)).alias("lines")))
    # Times are whole seconds: half a second more lets a line exactly at the gap join.
    session = F.session_window("at", f"{gap_seconds} seconds 500 milliseconds")
    return seconds.groupBy("component", session).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("lines").alias("errors")).drop("session_window")


def feed_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outage: a component's error lines no more than ten minutes apart, whatever files they came in."""
    return error_incidents(_landing(spark, data_dir))


FEED_ERROR_INCIDENTS_SQL = """
WITH l AS (SELECT unnest(string_split(content, chr(10))) AS line FROM landing_files WHERE starts_with(path, 'feed/')),
e AS (
  SELECT regexp_extract(line, '^[^ ]+ ERROR ([^ ]+)', 1) AS component, TRY_CAST(line[1:19] AS TIMESTAMP) AS ts
  FROM l WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2} ERROR [^ ]')),
s AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY component ORDER BY ts) > INTERVAL 10 MINUTE, true)::INT AS starts
  FROM e WHERE ts IS NOT NULL),
n AS (SELECT *, sum(starts) OVER (PARTITION BY component ORDER BY ts ROWS UNBOUNDED PRECEDING) AS incident FROM s)
SELECT component, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS errors FROM n GROUP BY component, incident
"""
