"""Jobs over a landed review delivery: strict and tolerant reads, per-file report,
quarantine, staging into the review table and merging into product statistics and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.operators import profile
from revrec.operators.dense_rank import dense_positions
from revrec.session import job_folder, materialize
from revrec.sources import review_text, tables
from revrec.sources.stats_table import QuantileTable, StatsTable
from revrec.sources.versions import read_if_present

STAGED_COLUMNS = ["file_name", "line_no", "seq", "marketplace", "customer_id", "review_id",
                  "product_id", "product_parent", "product_title", "product_category",
                  "star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase",
                  "review_headline", "review_body", "review_date", "landed_at"]

# Reference SQL (DuckDB) stating what each job returns, over views named as the tables.
DELIVERY_CTES = """
split AS (
  SELECT file_name, line_no, landed_at,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS clean
  FROM review_lines),
fields AS (
  SELECT *, string_split(clean, chr(9)) AS f, len(string_split(clean, chr(9))) AS field_count,
         clean = 'marketplace' || chr(9) || 'customer_id' || chr(9) || 'review_id' || chr(9) ||
                 'product_id' || chr(9) || 'product_parent' || chr(9) || 'product_title' || chr(9) ||
                 'product_category' || chr(9) || 'star_rating' || chr(9) || 'helpful_votes' ||
                 chr(9) || 'total_votes' || chr(9) || 'vine' || chr(9) || 'verified_purchase' ||
                 chr(9) || 'review_headline' || chr(9) || 'review_body' || chr(9) || 'review_date'
           AS is_header
  FROM split),
kept AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS customer_id,
    nullif(f[3], '') AS review_id, nullif(f[4], '') AS product_id,
    nullif(f[6], '') AS product_title,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS star_rating,
    CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS helpful_votes,
    CASE WHEN regexp_full_match(f[10], '-?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS total_votes,
    nullif(f[14], '') AS review_body,
    CASE WHEN regexp_full_match(f[15], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[15] AS DATE) END
      AS review_date
  FROM fields WHERE clean <> '' AND NOT is_header AND field_count <= 15)
"""

READ_REVIEWS_TOLERANT_SQL = "WITH " + DELIVERY_CTES + """
SELECT file_name, line_no, customer_id, review_id, product_id, product_title, star_rating,
       helpful_votes, total_votes, review_body, review_date FROM kept
"""

READ_REVIEWS_SQL = "WITH " + DELIVERY_CTES + """
SELECT file_name, line_no, nullif(f[1], '') AS marketplace, customer_id, review_id, product_id,
       CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END
         AS product_parent,
       product_title, nullif(f[7], '') AS product_category, star_rating, helpful_votes,
       total_votes, nullif(f[11], '') AS vine, nullif(f[12], '') AS verified_purchase,
       nullif(f[13], '') AS review_headline, review_body, review_date
FROM kept
WHERE field_count = 15
  AND (f[2] = '' OR customer_id IS NOT NULL)
  AND (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL))
  AND (f[8] = '' OR star_rating IS NOT NULL) AND (f[9] = '' OR helpful_votes IS NOT NULL)
  AND (f[10] = '' OR total_votes IS NOT NULL) AND (f[15] = '' OR review_date IS NOT NULL)
"""

BAD_REVIEW_LINES_SQL = "WITH " + DELIVERY_CTES + """
SELECT file_name, line_no, CASE WHEN clean = '' THEN 'blank' ELSE 'too_many_fields' END AS reason,
       CAST(field_count AS INTEGER) AS field_count
FROM fields WHERE clean = '' OR (field_count > 15 AND NOT is_header)
"""

READ_REVIEW_DIR_SQL = "WITH " + DELIVERY_CTES + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE clean <> '' AND NOT is_header AND field_count <= 15) AS kept_rows,
       count(*) FILTER (WHERE clean = '' OR (field_count > 15 AND NOT is_header)) AS dropped_lines,
       count(*) FILTER (WHERE clean <> '' AND NOT is_header AND field_count < 15) AS short_lines,
       max(landed_at) AS landed_at
FROM fields GROUP BY file_name
"""

MERGE_FEED_PRODUCT_STATS_SQL = "WITH " + DELIVERY_CTES + """,
both_rows AS (
  SELECT product_id, star_rating, 0 AS is_new FROM reviews WHERE product_id IS NOT NULL
  UNION ALL SELECT product_id, star_rating, 1 FROM kept WHERE product_id IS NOT NULL)
SELECT product_id, avg(star_rating) AS average_rating, count(*) AS review_count,
       sum(is_new) AS new_rows
FROM both_rows GROUP BY product_id
"""

STAGE_THEN_PROFILE_SQL = "WITH " + DELIVERY_CTES + """,
both_rows AS (
  SELECT star_rating, customer_id, product_id, 0 AS is_new FROM reviews
  UNION ALL SELECT star_rating, customer_id, product_id, 1 FROM kept),
ranked AS (
  SELECT 'rating' AS section, row_number() OVER (ORDER BY count(*) DESC, star_rating) AS rank,
         CAST(star_rating AS VARCHAR) AS value, count(*) AS review_count, sum(is_new) AS new_rows,
         CAST(NULL AS DOUBLE) AS average_rating, count(*) / sum(count(*)) OVER () AS share
  FROM both_rows WHERE star_rating IS NOT NULL GROUP BY star_rating
  UNION ALL
  SELECT 'customer', row_number() OVER (ORDER BY count(*) DESC, customer_id),
         CAST(customer_id AS VARCHAR), count(*), sum(is_new), NULL, NULL
  FROM both_rows WHERE customer_id IS NOT NULL GROUP BY customer_id
  UNION ALL
  SELECT 'product', row_number() OVER (ORDER BY count(*) DESC, product_id),
         product_id, count(*), sum(is_new), avg(star_rating), NULL
  FROM both_rows WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT section, CAST(rank AS INTEGER) AS rank, value, review_count, new_rows, average_rating, share
FROM ranked WHERE section = 'rating' OR rank <= 50
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.review_lines(spark, tables_dir)


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_text.parse_strict(_lines(spark, tables_dir)).drop("landed_at")


def read_reviews_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = review_text.parse_tolerant(_lines(spark, tables_dir))
    return rows.select("file_name", "line_no", "customer_id", "review_id", "product_id",
                       "product_title", "star_rating", "helpful_votes", "total_votes",
                       "review_body", "review_date")


def bad_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_text.bad_lines(_lines(spark, tables_dir))


def read_review_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_text.file_report(_lines(spark, tables_dir))


def stage_lines(lines: DataFrame, review_table: str, quarantine: str, counts: str,
                seq_start: int = 0) -> DataFrame:
    """Parse a delivery, append typed rows to ``review_table`` and quarantine the rest.

    Kept and dropped line counts per file are appended to ``counts``.
    Returns the staged rows as written.
    """
    staged = review_text.assign_seq(review_text.parse_tolerant(lines), seq_start) \
        .select(*STAGED_COLUMNS)
    staged.write.mode("append").parquet(review_table)
    review_text.bad_lines(lines).write.mode("append").parquet(quarantine)
    (review_text.file_report(lines)
     .select("file_name", "kept_rows", "dropped_lines", "header_lines", "landed_at")
     .write.mode("append").parquet(counts))
    return staged


def stage_review_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the landed delivery; new seq values follow those of all reviews and staged rows."""
    out = out_dir or job_folder(spark, "stage_review_feed")
    staged = read_if_present(spark, f"{out}/reviews")
    known = [tables.reviews(spark, tables_dir), *([] if staged is None else [staged])]
    last = max((table.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0] for table in known))
    stage_lines(_lines(spark, tables_dir), f"{out}/reviews", f"{out}/quarantine",
                f"{out}/line_counts", last + 1)
    return spark.read.parquet(f"{out}/reviews").select(*STAGED_COLUMNS)


def stage_then_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the landed delivery into ``out_dir``, then profile all reviews with it.

    Files already staged there are left out, so a repeated delivery counts once.
    """
    out = out_dir or job_folder(spark, "stage_then_profile")
    lines, staged = _lines(spark, tables_dir), read_if_present(spark, f"{out}/reviews")
    if staged is not None:
        files = staged.select(F.col("file_name").alias("known")).distinct()
        lines = lines.join(files, F.col("file_name").eqNullSafe(F.col("known")), "left_anti")
    history = tables.reviews(spark, tables_dir)
    last = max(table.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0]
               for table in (history, staged) if table is not None)
    stage_lines(lines, f"{out}/reviews", f"{out}/quarantine", f"{out}/line_counts", last + 1)
    return profile.profile_history(history, spark.read.parquet(f"{out}/reviews"))


def merge_feed_product_stats(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Build product statistics from the reviews, then upsert the landed delivery.

    The delivery is merged twice; the second merge finds every file already
    applied and leaves the table unchanged.
    """
    out = out_dir or job_folder(spark, "merge_feed_product_stats")
    table = StatsTable(spark, f"{out}/product_stats")
    if not table.exists():
        table.create(profile.project_ratings(tables.reviews(spark, tables_dir)))
    lines = _lines(spark, tables_dir)
    table.merge(lines)
    table.merge(lines)
    return table.current()


def landings(lines: DataFrame, most: int = 8) -> list[DataFrame]:
    """A delivery's lines file by file in landing order; of many files, neighbouring ones together in ``most`` steps."""
    files = lines.groupBy("file_name").agg(F.min("landed_at").alias("first"))
    placed = materialize(dense_positions(files, [F.asc("first"), F.asc("file_name")], "place").select("file_name", "place"))
    count = placed.count()
    steps = min(count, most)
    step = F.floor(F.col("place") * steps / F.lit(count))
    return [lines.join(placed.where(step == i), "file_name", "left_semi") for i in range(steps)]


def merge_feed_product_quantiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rating and vote quantiles per product, from stored summaries into which landed files are merged in order.

    The summaries are stored below ``out_dir`` by the first run; later runs merge only new files.
    """
    table = QuantileTable(spark, f"{out_dir or job_folder(spark, 'merge_feed_product_quantiles')}/product_quantiles")
    if not table.exists():
        table.create(tables.reviews(spark, tables_dir))
    for landed in landings(_lines(spark, tables_dir)):
        table.merge(landed)
    return table.current()
