"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each constant is a stand-alone query over the delivered tables registered as views
under their own names (``review_rows``, ``tracked_products``, ``marketplaces``,
``herding_bands``). The tests run these in DuckDB and compare the results with the
Spark queries of the same name. They are written for clarity, not speed, and share the
curated-review definition ``TYPED_CTES``.
"""

from starbias.sources.tables import REVIEW_FILE_FIELDS

# Newest version per review_id, parsed with the same rules as the Spark curation.
TYPED_CTES = r"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
    FROM review_rows) WHERE rn = 1
),
typed AS (
  SELECT
    coalesce(marketplace, upper(nullif(regexp_extract(source_file, '^reviews_([^_]+)_', 1), ''))) AS marketplace,
    replace(nullif(regexp_extract(source_file, '^reviews_[^_]+_(.*)_v1_[0-9]+\.tsv\.gz$', 1), ''), '_', ' ') AS category,
    customer_id, review_id, product_id, product_parent, product_title, product_category,
    CASE WHEN regexp_full_match(trim(star_rating), '[0-9]+')
              AND try_cast(trim(star_rating) AS INTEGER) BETWEEN 1 AND 5
         THEN try_cast(trim(star_rating) AS INTEGER) END AS star_rating,
    CASE WHEN regexp_full_match(trim(helpful_votes), '[0-9]+')
         THEN try_cast(trim(helpful_votes) AS INTEGER) END AS helpful_votes,
    CASE WHEN regexp_full_match(trim(total_votes), '[0-9]+')
         THEN try_cast(trim(total_votes) AS INTEGER) END AS total_votes,
    vine, verified_purchase, review_headline, review_body,
    CASE WHEN regexp_full_match(trim(review_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(review_date), '%Y-%m-%d') AS DATE) END AS review_date,
    source_file, ingested_at
  FROM latest
)"""


def _q(body: str) -> str:
    return "WITH " + TYPED_CTES + ",\n" + body


# The four calendar parts of every dated review (weekday 1 = Sunday).
_PARTS = r"""
parts AS (
  SELECT 'year' AS part, CAST(year(review_date) AS INTEGER) AS value, * FROM typed WHERE review_date IS NOT NULL
  UNION ALL SELECT 'month', CAST(month(review_date) AS INTEGER), * FROM typed WHERE review_date IS NOT NULL
  UNION ALL SELECT 'dayofweek', CAST(dayofweek(review_date) + 1 AS INTEGER), * FROM typed WHERE review_date IS NOT NULL
  UNION ALL SELECT 'dayofmonth', CAST(dayofmonth(review_date) AS INTEGER), * FROM typed WHERE review_date IS NOT NULL
)"""

_STATS = r"""avg(star_rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n, stddev_samp(star_rating) AS std_rating"""
_CI = r"""avg_rating - 1.96 * std_rating / sqrt(n) AS ci_low, avg_rating + 1.96 * std_rating / sqrt(n) AS ci_high"""

_CORRECTION = _PARTS + r""",
g AS (SELECT avg(star_rating) AS g FROM typed),
offsets AS (
  SELECT part, value, avg(star_rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n,
         avg(star_rating) - (SELECT g FROM g) AS rating_offset
  FROM parts GROUP BY part, value
),
corrected AS (
  SELECT t.*, t.star_rating AS raw_rating,
         t.star_rating - (oy.rating_offset + om.rating_offset + ow.rating_offset + od.rating_offset) AS time_rating
  FROM typed t
  LEFT JOIN offsets oy ON oy.part = 'year' AND oy.value = year(t.review_date)
  LEFT JOIN offsets om ON om.part = 'month' AND om.value = month(t.review_date)
  LEFT JOIN offsets ow ON ow.part = 'dayofweek' AND ow.value = dayofweek(t.review_date) + 1
  LEFT JOIN offsets od ON od.part = 'dayofmonth' AND od.value = dayofmonth(t.review_date)
  WHERE t.review_date IS NOT NULL
),
profile AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(time_rating) AS BIGINT) AS n_ratings,
         avg(time_rating) AS avg_time_rating,
         CASE WHEN sum(total_votes) <> 0 THEN sum(helpful_votes) / sum(total_votes) END AS helpful_ratio,
         CASE WHEN count(total_votes) <> 0 THEN count(helpful_votes) / count(total_votes) END AS vote_count_ratio,
         count(*) FILTER (WHERE verified_purchase = 'Y') / count(*) AS verified_share
  FROM corrected WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING count(time_rating) >= 3
),
median AS (
  SELECT (SELECT count(avg_time_rating) FROM profile) AS n_reviewers,
         (SELECT min(v) FROM (
            SELECT avg_time_rating AS v, count(*) OVER (ORDER BY avg_time_rating) AS c
            FROM profile WHERE avg_time_rating IS NOT NULL)
          WHERE 2 * c >= (SELECT count(avg_time_rating) FROM profile)) AS median
),
raw_means AS (
  SELECT customer_id, avg(star_rating) AS reviewer_raw_mean FROM typed
  WHERE customer_id IS NOT NULL GROUP BY customer_id
),
habit AS (
  SELECT c.*, m.reviewer_raw_mean, a.alpha,
         c.time_rating + a.alpha * ((SELECT median FROM median) - m.reviewer_raw_mean) AS corrected_rating
  FROM corrected c
  LEFT JOIN raw_means m USING (customer_id)
  JOIN (
    SELECT review_id,
           CASE WHEN coalesce(verified_purchase = 'Y', false) THEN base
                ELSE base + (1.0 - base) * 0.5 END AS alpha
    FROM (SELECT review_id, verified_purchase,
                 1.0 - coalesce(helpful_votes, 0) / greatest(1, coalesce(total_votes, 0))
                       * (1.0 - exp(-0.25 * coalesce(total_votes, 0))) AS base
          FROM corrected)
  ) a USING (review_id)
),
products AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(raw_rating) AS raw_rating,
         avg(time_rating) AS time_rating, avg(corrected_rating) AS corrected_rating
  FROM habit GROUP BY product_id
)"""

# ------------------------------------------------------------------------------ curation

TYPED_REVIEWS_SQL = _q("""
q AS (SELECT * FROM typed)
SELECT marketplace, category, customer_id, review_id, product_id, product_parent, product_title,
       product_category, star_rating, helpful_votes, total_votes, vine, verified_purchase,
       review_headline, review_body, review_date, source_file, ingested_at FROM q""")

QUARANTINE_BAD_REVIEWS_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, ingested_at, source_file, star_rating, helpful_votes, total_votes, review_date FROM review_rows),
f AS (
  SELECT *,
    star_rating IS NOT NULL AND NOT coalesce(regexp_full_match(trim(star_rating), '[0-9]+')
        AND try_cast(trim(star_rating) AS INTEGER) BETWEEN 1 AND 5, false) AS b1,
    helpful_votes IS NOT NULL AND NOT coalesce(regexp_full_match(trim(helpful_votes), '[0-9]+')
        AND try_cast(trim(helpful_votes) AS INTEGER) IS NOT NULL, false) AS b2,
    total_votes IS NOT NULL AND NOT coalesce(regexp_full_match(trim(total_votes), '[0-9]+')
        AND try_cast(trim(total_votes) AS INTEGER) IS NOT NULL, false) AS b3,
    review_date IS NOT NULL AND NOT coalesce(regexp_full_match(trim(review_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_strptime(trim(review_date), '%Y-%m-%d') IS NOT NULL, false) AS b4
  FROM r
)
SELECT review_id, ingested_at, source_file,
       list_filter([CASE WHEN b1 THEN 'star_rating' END, CASE WHEN b2 THEN 'helpful_votes' END,
                    CASE WHEN b3 THEN 'total_votes' END, CASE WHEN b4 THEN 'review_date' END],
                   lambda x: x IS NOT NULL) AS bad_fields,
       star_rating, helpful_votes, total_votes, review_date
FROM f WHERE b1 OR b2 OR b3 OR b4"""

DUPLICATE_REVIEW_AUDIT_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM review_rows),
per_file AS (SELECT source_file, count(*) AS n_records, count(DISTINCT review_id) AS n_ids FROM review_rows GROUP BY 1),
dist AS (SELECT source_file, count(*) AS n_distinct FROM d GROUP BY 1),
re AS (SELECT review_id FROM review_rows GROUP BY 1 HAVING count(DISTINCT ingested_at) >= 2),
rx AS (SELECT r.source_file, count(DISTINCT r.review_id) AS n_re FROM review_rows r JOIN re USING (review_id) GROUP BY 1)
SELECT p.source_file, CAST(n_records AS BIGINT) AS n_records, CAST(n_distinct AS BIGINT) AS n_distinct_records,
       CAST(n_records - n_distinct AS BIGINT) AS n_exact_repeats, CAST(n_ids AS BIGINT) AS n_review_ids,
       CAST(coalesce(n_re, 0) AS BIGINT) AS n_reexported
FROM per_file p JOIN dist USING (source_file) LEFT JOIN rx USING (source_file)"""

SOURCE_FILE_INVENTORY_SQL = r"""
SELECT source_file,
       upper(regexp_extract(source_file, '^reviews_([^_]+)_', 1)) AS market,
       replace(regexp_replace(regexp_extract(source_file, '^reviews_[^_]+_(.*)\.tsv\.gz$', 1), '_v1_[0-9]+.*$', ''), '_', ' ') AS category_label,
       CAST(regexp_extract(source_file, '_v1_([0-9]+)\.tsv\.gz$', 1) AS INTEGER) AS shard,
       CAST(count(*) AS BIGINT) AS n_records, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       CAST(count(*) FILTER (WHERE marketplace IS NOT NULL AND marketplace <> upper(regexp_extract(source_file, '^reviews_([^_]+)_', 1))) AS BIGINT) AS n_market_mismatch,
       CAST(count(*) FILTER (WHERE marketplace IS NULL) AS BIGINT) AS n_null_market
FROM review_rows GROUP BY source_file"""

UPSERT_LATEST_REVIEWS_SQL = _q("""
v AS (SELECT review_id, min(ingested_at) AS first_ingested_at, CAST(count(DISTINCT ingested_at) AS BIGINT) AS n_versions
      FROM review_rows GROUP BY review_id)
SELECT t.review_id, t.star_rating, t.helpful_votes, t.total_votes, t.review_body, t.ingested_at,
       v.first_ingested_at, v.n_versions
FROM typed t JOIN v USING (review_id)""")

# ---------------------------------------------------------------------- row-level views

VOTED_REVIEWS_SQL = _q("""
q AS (SELECT review_id, product_id, star_rating, helpful_votes, total_votes,
             CAST(helpful_votes AS DOUBLE) / total_votes AS helpful_ratio
      FROM typed WHERE total_votes > 9)
SELECT * FROM q""")

CAPPED_VOTE_SAMPLE_SQL = _q("""
voted AS (SELECT review_id, star_rating, CAST(helpful_votes AS DOUBLE) / total_votes AS helpful_ratio
          FROM typed WHERE total_votes > 9),
c AS (SELECT count(*) AS c FROM voted)
SELECT review_id, star_rating, helpful_ratio FROM voted
WHERE (SELECT c FROM c) <= 100000
   OR CAST(CAST('0x' || substr(md5('123456:' || review_id), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296.0
      < 100000.0 / (SELECT c FROM c)""")

REVIEWS_OF_TRACKED_PRODUCTS_SQL = _q("""
ids AS (SELECT DISTINCT product_id FROM tracked_products WHERE product_id IS NOT NULL)
SELECT review_id, product_id, marketplace, customer_id, star_rating, review_date
FROM typed WHERE product_id IN (SELECT product_id FROM ids)""")

PRODUCT_TITLES_SQL = _q("""
ids AS (SELECT DISTINCT product_id FROM tracked_products WHERE product_id IS NOT NULL)
SELECT product_id, arg_min(product_title, review_id) FILTER (WHERE product_title IS NOT NULL) AS title
FROM typed WHERE product_id IN (SELECT product_id FROM ids) GROUP BY product_id""")

CALENDAR_PARTS_SQL = _q("""
q AS (SELECT review_id, review_date, CAST(year(review_date) AS INTEGER) AS year,
             CAST(month(review_date) AS INTEGER) AS month,
             CAST(dayofweek(review_date) + 1 AS INTEGER) AS dayofweek,
             CAST(dayofmonth(review_date) AS INTEGER) AS dayofmonth FROM typed)
SELECT * FROM q""")

LENGTH_BUCKETS_SQL = _q("""
q AS (SELECT review_id, CAST(coalesce(length(review_headline), 0) AS INTEGER) AS headline_length,
             CAST(coalesce(length(review_body), 0) AS INTEGER) AS body_length FROM typed)
SELECT review_id, headline_length, body_length,
       CAST(floor(headline_length / 3) * 3 AS INTEGER) AS title_bucket,
       CAST(floor(body_length / 100) * 100 AS INTEGER) AS body_bucket FROM q""")

REVIEW_ALPHA_SQL = _q("""
q AS (SELECT review_id, helpful_votes, total_votes, verified_purchase,
             1.0 - exp(-0.25 * coalesce(total_votes, 0)) AS importance,
             1.0 - coalesce(helpful_votes, 0) / greatest(1, coalesce(total_votes, 0))
                   * (1.0 - exp(-0.25 * coalesce(total_votes, 0))) AS base
      FROM typed)
SELECT review_id, helpful_votes, total_votes, verified_purchase, importance,
       CASE WHEN coalesce(verified_purchase = 'Y', false) THEN base ELSE base + (1.0 - base) * 0.5 END AS alpha
FROM q""")

HELPFUL_RATIO_BINS_SQL = _q("""
v AS (SELECT review_id, CAST(helpful_votes AS DOUBLE) / total_votes AS helpful_ratio FROM typed
      WHERE total_votes > 9 AND helpful_votes IS NOT NULL),
r AS (SELECT min(helpful_ratio) AS lo, max(helpful_ratio) AS hi FROM v)
SELECT review_id, helpful_ratio,
       CAST(CASE WHEN r.hi = r.lo THEN 0 ELSE
         (SELECT count(*) FROM range(1, 50) e(i) WHERE r.lo + i * ((r.hi - r.lo) / 50) < helpful_ratio) END AS INTEGER) AS bin
FROM v, r""")

POPULARITY_LOG_BINS_SQL = _q("""
p AS (SELECT product_id, CAST(count(*) AS BIGINT) AS n_reviews FROM typed GROUP BY product_id HAVING count(*) > 2)
SELECT product_id, n_reviews,
       CAST(CASE WHEN n_reviews BETWEEN 10 AND 1000 THEN
         (SELECT count(*) FROM range(1, 49) e(i) WHERE pow(10, 1 + 2 * i / 49) < n_reviews) END AS INTEGER) AS bin
FROM p""")

# ------------------------------------------------------------------------------ profiles

GLOBAL_RATING_STATS_SQL = _q("""
q AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(star_rating) AS BIGINT) AS n_rated,
             avg(star_rating) AS avg_rating, stddev_samp(star_rating) AS std_rating FROM typed)
SELECT * FROM q""")

RATING_BY_VERIFIED_YEAR_SQL = _q("""
s AS (SELECT verified_purchase, CAST(year(review_date) AS INTEGER) AS year, """ + _STATS + """
      FROM typed WHERE verified_purchase IN ('Y', 'N') GROUP BY 1, 2),
q AS (SELECT *, """ + _CI + """ FROM s)
SELECT * FROM q WHERE year IS NOT NULL AND avg_rating IS NOT NULL AND std_rating IS NOT NULL
  AND ci_low IS NOT NULL AND ci_high IS NOT NULL""")


def _calendar_sql(part: str, expr: str) -> str:
    return _q(f"""
s AS (SELECT CAST({expr} AS INTEGER) AS {part}, {_STATS} FROM typed GROUP BY 1)
SELECT *, {_CI} FROM s""")


RATING_BY_YEAR_SQL = _calendar_sql("year", "year(review_date)")
RATING_BY_MONTH_SQL = _calendar_sql("month", "month(review_date)")
RATING_BY_DAYOFWEEK_SQL = _calendar_sql("dayofweek", "dayofweek(review_date) + 1")
RATING_BY_DAYOFMONTH_SQL = _calendar_sql("dayofmonth", "dayofmonth(review_date)")

RATING_BY_HELPFUL_RATIO_SQL = _q("""
v AS (SELECT star_rating, CAST(helpful_votes AS DOUBLE) / total_votes AS helpful_ratio FROM typed
      WHERE total_votes > 9 AND helpful_votes IS NOT NULL),
r AS (SELECT min(helpful_ratio) AS lo, max(helpful_ratio) AS hi FROM v),
b AS (SELECT v.*, CASE WHEN r.hi = r.lo THEN 0 ELSE
        (SELECT count(*) FROM range(1, 50) e(i) WHERE r.lo + i * ((r.hi - r.lo) / 50) < helpful_ratio) END AS bin
      FROM v, r),
s AS (SELECT bin, avg(helpful_ratio) AS mean_ratio, avg(star_rating) AS avg_rating,
             CAST(count(star_rating) AS BIGINT) AS n, stddev_samp(star_rating) AS std_rating FROM b GROUP BY bin),
spine AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT spine.bin, mean_ratio, avg_rating, CAST(coalesce(n, 0) AS BIGINT) AS n, std_rating,
       avg_rating - 1.96 * std_rating / sqrt(coalesce(n, 0)) AS ci_low,
       avg_rating + 1.96 * std_rating / sqrt(coalesce(n, 0)) AS ci_high
FROM spine LEFT JOIN s ON s.bin = spine.bin""")

PRODUCT_RATINGS_SQL = _q("""
q AS (SELECT product_id, avg(star_rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n_reviews
      FROM typed GROUP BY product_id HAVING count(*) > 2)
SELECT * FROM q""")

RATING_BY_POPULARITY_SQL = _q("""
p AS (SELECT product_id, avg(star_rating) AS avg_rating, count(*) AS n_reviews FROM typed
      GROUP BY product_id HAVING count(*) > 2),
b AS (SELECT p.*, (SELECT count(*) FROM range(1, 49) e(i) WHERE pow(10, 1 + 2 * i / 49) < n_reviews) AS bin
      FROM p WHERE n_reviews BETWEEN 10 AND 1000),
s AS (SELECT bin, avg(n_reviews) AS mean_reviews, avg(avg_rating) AS avg_rating,
             CAST(count(avg_rating) AS BIGINT) AS n, stddev_samp(avg_rating) AS std_rating FROM b GROUP BY bin),
spine AS (SELECT CAST(range AS INTEGER) AS bin FROM range(49))
SELECT spine.bin, mean_reviews, avg_rating, CAST(coalesce(n, 0) AS BIGINT) AS n, std_rating,
       avg_rating - 1.96 * std_rating / sqrt(coalesce(n, 0)) AS ci_low,
       avg_rating + 1.96 * std_rating / sqrt(coalesce(n, 0)) AS ci_high
FROM spine LEFT JOIN s ON s.bin = spine.bin""")

RATING_BY_TITLE_LENGTH_SQL = _q("""
s AS (SELECT CAST(floor(coalesce(length(review_headline), 0) / 3) * 3 AS INTEGER) AS title_bucket, """ + _STATS + """
      FROM typed GROUP BY 1)
SELECT *, """ + _CI + """ FROM s WHERE title_bucket <= 128""")

RATING_BY_BODY_LENGTH_SQL = _q("""
s AS (SELECT CAST(floor(coalesce(length(review_body), 0) / 100) * 100 AS INTEGER) AS body_bucket, """ + _STATS + """
      FROM typed GROUP BY 1)
SELECT *, """ + _CI + """ FROM s WHERE body_bucket <= 10000""")

TOP_HEADLINES_SQL = _q("""
c AS (SELECT review_headline AS headline, CAST(count(*) AS BIGINT) AS n FROM typed
      WHERE length(review_headline) = 10 GROUP BY 1 HAVING count(*) > 5)
SELECT headline, n, CAST(row_number() OVER (ORDER BY n DESC, headline) AS INTEGER) AS rank
FROM c ORDER BY n DESC, headline LIMIT 6""")

PRODUCTS_WITH_N_REVIEWS_SQL = _q("""
p AS (SELECT product_id, avg(star_rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n_reviews FROM typed
      GROUP BY product_id HAVING count(*) = 20)
SELECT product_id, avg_rating, n_reviews, CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS rank
FROM p ORDER BY product_id LIMIT 6""")

PRODUCT_RATING_INTERVALS_SQL = _q("""
s AS (SELECT product_id, """ + _STATS + """ FROM typed GROUP BY product_id)
SELECT product_id, n, avg_rating, std_rating, """ + _CI + """ FROM s""")

VERIFIED_GAP_BY_CATEGORY_SQL = _q("""
s AS (SELECT category, CAST(year(review_date) AS INTEGER) AS year,
             CAST(count(*) FILTER (WHERE verified_purchase = 'Y') AS BIGINT) AS n_y,
             avg(star_rating) FILTER (WHERE verified_purchase = 'Y') AS avg_y,
             CAST(count(*) FILTER (WHERE verified_purchase = 'N') AS BIGINT) AS n_n,
             avg(star_rating) FILTER (WHERE verified_purchase = 'N') AS avg_n
      FROM typed WHERE review_date IS NOT NULL AND verified_purchase IN ('Y', 'N') GROUP BY 1, 2)
SELECT *, avg_y - avg_n AS gap FROM s WHERE avg_y IS NOT NULL AND avg_n IS NOT NULL""")

MARKET_CALENDAR_PROFILE_SQL = _q("""
p AS (
  SELECT marketplace, 'year' AS part, CAST(year(review_date) AS INTEGER) AS value, star_rating FROM typed
  UNION ALL SELECT marketplace, 'month', CAST(month(review_date) AS INTEGER), star_rating FROM typed
  UNION ALL SELECT marketplace, 'dayofweek', CAST(dayofweek(review_date) + 1 AS INTEGER), star_rating FROM typed
  UNION ALL SELECT marketplace, 'dayofmonth', CAST(dayofmonth(review_date) AS INTEGER), star_rating FROM typed),
s AS (SELECT marketplace, part, value, """ + _STATS + """ FROM p GROUP BY 1, 2, 3)
SELECT *, """ + _CI + """ FROM s""")

COHORT_COUNTS_SQL = _q("""
c AS (SELECT product_id,
             count(*) FILTER (WHERE marketplace = 'US') AS n_a, count(*) FILTER (WHERE marketplace = 'UK') AS n_b
      FROM typed WHERE marketplace IN ('US', 'UK') GROUP BY product_id),
fd AS (SELECT marketplace, product_id, min(review_date) AS d FROM typed
       WHERE marketplace IN ('US', 'UK') AND review_date IS NOT NULL GROUP BY 1, 2),
fl AS (SELECT t.marketplace, t.product_id,
              avg(star_rating) FILTER (WHERE review_date = fd.d) AS f,
              avg(star_rating) FILTER (WHERE review_date > fd.d) AS l
       FROM typed t JOIN fd USING (marketplace, product_id) GROUP BY 1, 2),
h AS (SELECT c.product_id FROM c
      JOIN fl a ON a.product_id = c.product_id AND a.marketplace = 'US'
      JOIN fl b ON b.product_id = c.product_id AND b.marketplace = 'UK'
      WHERE n_a > 5 AND n_a < 10000 AND n_b > 5 AND n_b < 10000
        AND a.f IS NOT NULL AND a.l IS NOT NULL AND b.f IS NOT NULL AND b.l IS NOT NULL)
SELECT 'voted_reviews' AS cohort, CAST(count(*) AS BIGINT) AS n FROM typed WHERE total_votes > 9
UNION ALL SELECT 'products', CAST(count(DISTINCT product_id) AS BIGINT) FROM typed
UNION ALL SELECT 'products_3plus', CAST(count(*) AS BIGINT) FROM (SELECT product_id FROM typed GROUP BY 1 HAVING count(*) > 2)
UNION ALL SELECT 'herding_us_uk', CAST(count(*) AS BIGINT) FROM h""")

# ------------------------------------------------------------------------------- markets

PRODUCT_PROFILE_SQL = _q("""
q AS (SELECT marketplace, product_id, product_title, avg(star_rating) AS rating,
             CAST(count(*) AS BIGINT) AS n_reviews, min(review_date) AS first_date,
             stddev_samp(star_rating) AS std_rating
      FROM typed GROUP BY marketplace, product_id, product_title)
SELECT * FROM q""")

_COMMON = """
pa AS (SELECT product_id, avg(star_rating) AS a_rating, CAST(count(*) AS BIGINT) AS a_n_reviews,
              min(review_date) AS a_first_date, stddev_samp(star_rating) AS a_std_rating
       FROM typed WHERE marketplace = 'US' GROUP BY product_id),
pb AS (SELECT product_id, avg(star_rating) AS b_rating, CAST(count(*) AS BIGINT) AS b_n_reviews,
              min(review_date) AS b_first_date, stddev_samp(star_rating) AS b_std_rating
       FROM typed WHERE marketplace = 'UK' GROUP BY product_id),
common AS (SELECT * FROM pa JOIN pb USING (product_id)),
starts AS (SELECT product_id, greatest(a_first_date, b_first_date) AS start_date FROM common),
overlap AS (SELECT t.marketplace, t.review_id, t.product_id, t.star_rating, t.review_date
            FROM typed t JOIN starts s USING (product_id)
            WHERE t.marketplace IN ('US', 'UK') AND s.start_date IS NOT NULL AND t.review_date >= s.start_date),
oprof AS (SELECT marketplace, product_id, avg(star_rating) AS rating, CAST(count(*) AS BIGINT) AS n_reviews,
                 min(review_date) AS first_date, stddev_samp(star_rating) AS std_rating
          FROM overlap GROUP BY marketplace, product_id)"""

COMMON_PRODUCTS_SQL = _q(_COMMON + """
SELECT product_id, a_rating, a_n_reviews, a_first_date, a_std_rating, b_rating, b_n_reviews,
       b_first_date, b_std_rating FROM common""")

COMMON_START_DATE_SQL = _q(_COMMON + """
SELECT product_id, start_date FROM starts""")

OVERLAP_REVIEWS_SQL = _q(_COMMON + """
SELECT * FROM overlap""")

OVERLAP_PRODUCT_PROFILE_SQL = _q(_COMMON + """
SELECT * FROM oprof""")

MARKET_MEAN_RATING_SQL = _q(_COMMON + """
SELECT marketplace, CAST(count(rating) AS BIGINT) AS n_products, avg(rating) AS mean_of_means
FROM oprof GROUP BY marketplace""")

_BOX = """
box_q AS (SELECT {keys}, CAST(count(*) AS BIGINT) AS n_products,
                 quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
                 quantile_cont(rating, 0.75) AS q3
          FROM {src} WHERE rating IS NOT NULL GROUP BY {keys}),
box AS (SELECT q.{keys_q}, q.n_products, q.q1, q.median, q.q3,
               CASE WHEN q.q3 = q.q1 THEN min(s.rating)
                    ELSE least(min(s.rating) FILTER (WHERE s.rating >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) END AS whisker_low,
               CASE WHEN q.q3 = q.q1 THEN max(s.rating)
                    ELSE greatest(max(s.rating) FILTER (WHERE s.rating <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) END AS whisker_high
        FROM box_q q JOIN {src} s USING ({keys})
        WHERE s.rating IS NOT NULL
        GROUP BY q.{keys_q}, q.n_products, q.q1, q.median, q.q3)"""

MARKET_BOX_STATS_SQL = _q(_COMMON + "," + _BOX.format(keys="marketplace", keys_q="marketplace", src="oprof") + """
SELECT * FROM box""")

OVERLAP_REVIEWS_BY_TITLE_SQL = _q("""
prof AS (SELECT marketplace, product_id, product_title, min(review_date) AS first_date FROM typed
         WHERE marketplace IN ('US', 'UK') GROUP BY 1, 2, 3),
pairs AS (SELECT a.product_id, a.product_title AS title_a, b.product_title AS title_b,
                 greatest(a.first_date, b.first_date) AS start_date
          FROM prof a JOIN prof b ON a.product_id = b.product_id AND a.marketplace = 'US' AND b.marketplace = 'UK')
SELECT t.marketplace, t.review_id, t.product_id, p.title_a, p.title_b, p.start_date, t.star_rating, t.review_date
FROM typed t JOIN pairs p USING (product_id)
WHERE t.marketplace IN ('US', 'UK') AND p.start_date IS NOT NULL AND t.review_date >= p.start_date""")

# ------------------------------------------------------------------------------- herding

_HERDING = """
cnt AS (SELECT product_id,
               CAST(count(*) FILTER (WHERE marketplace = 'US') AS BIGINT) AS n_a,
               CAST(count(*) FILTER (WHERE marketplace = 'UK') AS BIGINT) AS n_b
        FROM typed WHERE marketplace IN ('US', 'UK') GROUP BY product_id),
cands AS (SELECT * FROM cnt WHERE n_a > 5 AND n_a < 10000 AND n_b > 5 AND n_b < 10000),
fd AS (SELECT marketplace, product_id, min(review_date) AS d FROM typed
       WHERE review_date IS NOT NULL AND marketplace IS NOT NULL GROUP BY 1, 2),
fvl AS (SELECT t.marketplace, t.product_id, fd.d AS first_date,
               avg(star_rating) FILTER (WHERE review_date = fd.d) AS first_rating,
               CAST(count(*) FILTER (WHERE review_date = fd.d) AS BIGINT) AS n_first,
               avg(star_rating) FILTER (WHERE review_date > fd.d) AS later_rating,
               CAST(count(*) FILTER (WHERE review_date > fd.d) AS BIGINT) AS n_later
        FROM typed t JOIN fd USING (marketplace, product_id) GROUP BY 1, 2, 3),
fvl_ok AS (SELECT * FROM fvl WHERE first_rating IS NOT NULL AND later_rating IS NOT NULL),
diffs AS (SELECT c.product_id, a.first_rating - b.first_rating AS first_diff, a.later_rating - b.later_rating AS avg_diff
          FROM cands c JOIN fvl_ok a ON a.product_id = c.product_id AND a.marketplace = 'US'
                       JOIN fvl_ok b ON b.product_id = c.product_id AND b.marketplace = 'UK'),
whole AS (SELECT * FROM diffs WHERE abs(first_diff - round(first_diff)) < 1e-9)"""

HERDING_CANDIDATES_SQL = _q(_HERDING + """
SELECT product_id, n_a, n_b FROM cands""")

FIRST_DAY_REVIEWS_SQL = _q(_HERDING + """
SELECT t.marketplace, t.product_id, t.review_id, t.star_rating, t.review_date
FROM typed t JOIN fd ON fd.marketplace = t.marketplace AND fd.product_id = t.product_id AND t.review_date = fd.d
WHERE t.marketplace IN ('US', 'UK') AND t.product_id IN (SELECT product_id FROM cands)""")

FIRST_VS_LATER_SQL = _q(_HERDING + """
SELECT * FROM fvl_ok""")

HERDING_DIFFS_SQL = _q(_HERDING + """
SELECT * FROM diffs""")

WHOLE_FIRST_DIFFS_SQL = _q(_HERDING + """
SELECT * FROM whole""")

HERDING_CORRELATION_SQL = _q(_HERDING + """
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(avg_diff, first_diff) > 0 AND regr_syy(avg_diff, first_diff) > 0
            THEN regr_sxy(avg_diff, first_diff) / sqrt(regr_sxx(avg_diff, first_diff) * regr_syy(avg_diff, first_diff)) END AS r
FROM whole""")

HERDING_REGRESSION_SQL = _q(_HERDING + """,
s AS (SELECT CAST(count(*) AS BIGINT) AS n, avg(first_diff) AS mean_x, avg(avg_diff) AS mean_y,
             regr_sxx(avg_diff, first_diff) AS sxx, regr_syy(avg_diff, first_diff) AS syy,
             regr_sxy(avg_diff, first_diff) AS sxy FROM diffs),
f AS (SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
             CASE WHEN n >= 3 AND sxx > 0 THEN (syy - sxy * sxy / sxx) / (n - 2) END AS s2 FROM s)
SELECT n, mean_x, sxx, syy, sxy, slope, mean_y - slope * mean_x AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       s2, sqrt(greatest(s2, 0) / sxx) AS slope_se FROM f""")

HERDING_EXAMPLES_SQL = _q(_HERDING + """
SELECT product_id, first_diff, avg_diff,
       CAST(row_number() OVER (ORDER BY first_diff, avg_diff, product_id) AS INTEGER) AS rank
FROM whole WHERE abs(first_diff - 3) < 1e-9 AND avg_diff > -0.35""")

PRODUCTS_HERDING_ALL_PAIRS = """
pairs AS (SELECT a.market_code AS market_a, b.market_code AS market_b FROM marketplaces a JOIN marketplaces b
          ON a.list_pos IS NOT NULL AND b.list_pos IS NOT NULL AND a.list_pos < b.list_pos),
cnt_m AS (SELECT marketplace, product_id, count(*) AS n FROM typed WHERE marketplace IS NOT NULL GROUP BY 1, 2),
fd AS (SELECT marketplace, product_id, min(review_date) AS d FROM typed
       WHERE review_date IS NOT NULL AND marketplace IS NOT NULL GROUP BY 1, 2),
fvl AS (SELECT t.marketplace, t.product_id,
               avg(star_rating) FILTER (WHERE review_date = fd.d) AS f,
               avg(star_rating) FILTER (WHERE review_date > fd.d) AS l
        FROM typed t JOIN fd USING (marketplace, product_id) GROUP BY 1, 2)"""

HERDING_ALL_MARKET_PAIRS_SQL = _q(PRODUCTS_HERDING_ALL_PAIRS + """
SELECT p.market_a, p.market_b, ca.product_id, a.f - b.f AS first_diff, a.l - b.l AS avg_diff
FROM pairs p
JOIN cnt_m ca ON ca.marketplace = p.market_a
JOIN cnt_m cb ON cb.marketplace = p.market_b AND cb.product_id = ca.product_id
JOIN fvl a ON a.marketplace = p.market_a AND a.product_id = ca.product_id
JOIN fvl b ON b.marketplace = p.market_b AND b.product_id = ca.product_id
WHERE ca.n > 5 AND ca.n < 10000 AND cb.n > 5 AND cb.n < 10000
  AND a.f IS NOT NULL AND a.l IS NOT NULL AND b.f IS NOT NULL AND b.l IS NOT NULL""")

HERDING_FADE_SQL = _q(PRODUCTS_HERDING_ALL_PAIRS + """,
gaps AS (SELECT p.market_a, p.market_b, ca.product_id, a.f - b.f AS first_diff
  FROM pairs p
  JOIN cnt_m ca ON ca.marketplace = p.market_a
  JOIN cnt_m cb ON cb.marketplace = p.market_b AND cb.product_id = ca.product_id
  JOIN fvl a ON a.marketplace = p.market_a AND a.product_id = ca.product_id
  JOIN fvl b ON b.marketplace = p.market_b AND b.product_id = ca.product_id
  WHERE ca.n > 5 AND ca.n < 10000 AND cb.n > 5 AND cb.n < 10000
    AND a.f IS NOT NULL AND a.l IS NOT NULL AND b.f IS NOT NULL AND b.l IS NOT NULL),
numbered AS (SELECT marketplace, product_id, star_rating,
                    row_number() OVER (PARTITION BY marketplace, product_id ORDER BY review_date, review_id) AS k
             FROM typed JOIN fd USING (marketplace, product_id) WHERE star_rating IS NOT NULL AND review_date > fd.d),
stages AS (SELECT marketplace, product_id, CAST(1 << (length(bin(k)) - 1) AS BIGINT) AS from_review, avg(star_rating) AS m
           FROM numbered GROUP BY 1, 2, 3),
rows_ AS (SELECT g.market_a, g.market_b, a.from_review, g.first_diff AS x, a.m - b.m AS y, a1.m - b1.m AS y1 FROM gaps g
  JOIN stages a ON a.marketplace = market_a AND a.product_id = g.product_id
  JOIN stages b ON b.marketplace = market_b AND b.product_id = g.product_id AND b.from_review = a.from_review
  JOIN stages a1 ON a1.marketplace = market_a AND a1.product_id = g.product_id AND a1.from_review = 1
  JOIN stages b1 ON b1.marketplace = market_b AND b1.product_id = g.product_id AND b1.from_review = 1)
SELECT market_a, market_b, from_review, CAST(count(*) AS BIGINT) AS n_products,
       CASE WHEN max(x) - min(x) > 1e-9 THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) - min(x) > 1e-9 THEN regr_slope(y1, x) END AS slope_start,
       CASE WHEN max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 THEN corr(y, x) END AS r
FROM rows_ GROUP BY 1, 2, 3""")

HERDING_BY_BAND_SQL = _q(_HERDING + """,
rows_ AS (SELECT d.*, c.n_a, c.n_b FROM diffs d JOIN cnt c USING (product_id)),
inb AS (SELECT b.band_id, r.* FROM herding_bands b JOIN rows_ r
        ON r.n_a > b.min_reviews AND r.n_a < b.max_reviews AND r.n_b > b.min_reviews AND r.n_b < b.max_reviews),
s AS (SELECT band_id, count(*) AS n, avg(first_diff) AS mean_x, avg(avg_diff) AS mean_y,
             regr_sxx(avg_diff, first_diff) AS sxx, regr_syy(avg_diff, first_diff) AS syy,
             regr_sxy(avg_diff, first_diff) AS sxy,
             count(*) FILTER (WHERE abs(first_diff - round(first_diff)) < 1e-9) AS n_whole,
             regr_sxx(avg_diff, first_diff) FILTER (WHERE abs(first_diff - round(first_diff)) < 1e-9) AS wsxx,
             regr_syy(avg_diff, first_diff) FILTER (WHERE abs(first_diff - round(first_diff)) < 1e-9) AS wsyy,
             regr_sxy(avg_diff, first_diff) FILTER (WHERE abs(first_diff - round(first_diff)) < 1e-9) AS wsxy
      FROM inb GROUP BY band_id)
SELECT CAST(b.band_id AS INTEGER) AS band_id, b.label, CAST(coalesce(s.n, 0) AS BIGINT) AS n,
       CASE WHEN s.n >= 2 AND s.sxx > 0 THEN s.sxy / s.sxx END AS slope,
       CASE WHEN s.n >= 2 AND s.sxx > 0 THEN s.mean_y - s.sxy / s.sxx * s.mean_x END AS intercept,
       CASE WHEN s.n >= 3 AND s.sxx > 0 THEN sqrt(greatest((s.syy - s.sxy * s.sxy / s.sxx) / (s.n - 2), 0) / s.sxx) END AS slope_se,
       CAST(coalesce(s.n_whole, 0) AS BIGINT) AS n_whole,
       CASE WHEN s.n_whole >= 2 AND s.wsxx > 0 AND s.wsyy > 0 THEN s.wsxy / sqrt(s.wsxx * s.wsyy) END AS r_whole
FROM herding_bands b LEFT JOIN s USING (band_id)""")

_AFTER_FIRST = """
seqd AS (SELECT marketplace, product_id, review_id, review_date, star_rating,
                CAST(row_number() OVER (PARTITION BY marketplace, product_id ORDER BY review_date, review_id) AS INTEGER) AS seq
         FROM typed WHERE review_date IS NOT NULL AND marketplace IS NOT NULL),
after AS (SELECT * FROM seqd WHERE seq > 1),
running AS (SELECT marketplace, product_id, review_id, review_date, seq,
                   avg(star_rating) OVER (PARTITION BY marketplace, product_id ORDER BY seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean
            FROM after)"""

REVIEWS_AFTER_FIRST_SQL = _q(_AFTER_FIRST + """
SELECT marketplace, product_id, review_id, review_date, star_rating, seq FROM after""")

RUNNING_MEAN_RATING_SQL = _q(_AFTER_FIRST + """
SELECT * FROM running""")

HERDING_TRAJECTORY_SQL = _q(_HERDING + "," + _AFTER_FIRST + """
SELECT r.product_id, r.marketplace, r.review_id, r.review_date, r.seq, r.running_mean, d.first_diff, d.avg_diff
FROM running r JOIN diffs d USING (product_id)
WHERE r.marketplace IN ('US', 'UK')
  AND r.product_id IN (SELECT product_id FROM tracked_products WHERE list_name = 'herding_watch')""")

# ---------------------------------------------------------------------------- correction

TIME_OFFSETS_SQL = _q(_CORRECTION + """
SELECT part, value, avg_rating, n, rating_offset FROM offsets""")

MARKET_TIME_OFFSETS_SQL = _q(_PARTS + """,
g AS (SELECT marketplace, avg(star_rating) AS g FROM typed WHERE marketplace IS NOT NULL GROUP BY 1)
SELECT p.marketplace, part, value, avg(star_rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n,
       avg(star_rating) - any_value(g.g) AS rating_offset
FROM parts p JOIN g USING (marketplace) GROUP BY 1, 2, 3""")

TIME_CORRECTED_REVIEWS_SQL = _q(_CORRECTION + """
SELECT review_id, customer_id, product_id, marketplace, review_date, raw_rating, time_rating,
       helpful_votes, total_votes, verified_purchase FROM corrected""")

RESIDUAL_TIME_PROFILE_SQL = _q(_CORRECTION + """,
rp AS (
  SELECT 'year' AS part, CAST(year(review_date) AS INTEGER) AS value, time_rating FROM corrected
  UNION ALL SELECT 'month', CAST(month(review_date) AS INTEGER), time_rating FROM corrected
  UNION ALL SELECT 'dayofweek', CAST(dayofweek(review_date) + 1 AS INTEGER), time_rating FROM corrected
  UNION ALL SELECT 'dayofmonth', CAST(dayofmonth(review_date) AS INTEGER), time_rating FROM corrected),
s AS (SELECT part, value, avg(time_rating) AS avg_rating, CAST(count(*) AS BIGINT) AS n,
             stddev_samp(time_rating) AS std_rating FROM rp GROUP BY 1, 2)
SELECT *, """ + _CI + """ FROM s""")

REVIEWER_PROFILE_SQL = _q(_CORRECTION + """
SELECT * FROM profile""")

REVIEWER_RATING_HISTOGRAM_SQL = _q(_CORRECTION + """,
v AS (SELECT avg_time_rating AS x FROM profile WHERE avg_time_rating IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 0 ELSE
        (SELECT count(*) FROM range(1, 20) e(i) WHERE r.lo + i * ((r.hi - r.lo) / 20) <= x) END AS bin FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(s.range AS INTEGER) AS bin, r.lo + s.range * ((r.hi - r.lo) / 20) AS bin_low,
       r.lo + (s.range + 1) * ((r.hi - r.lo) / 20) AS bin_high, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(20) s CROSS JOIN r LEFT JOIN c ON c.bin = s.range""")

RATING_BY_REVIEWER_ACTIVITY_SQL = _q(_CORRECTION + """,
v AS (SELECT n_ratings, avg_time_rating FROM profile WHERE n_ratings < 500),
r AS (SELECT min(n_ratings) AS lo, max(n_ratings) AS hi FROM v),
b AS (SELECT v.*, CASE WHEN r.hi = r.lo THEN 0 ELSE
        (SELECT count(*) FROM range(1, 10) e(i) WHERE r.lo + i * ((r.hi - r.lo) / 10) < n_ratings) END AS bin
      FROM v, r),
s AS (SELECT bin, avg(n_ratings) AS mean_ratings, avg(avg_time_rating) AS avg_rating,
             CAST(count(avg_time_rating) AS BIGINT) AS n, stddev_samp(avg_time_rating) AS std_rating FROM b GROUP BY bin)
SELECT CAST(spine.range AS INTEGER) AS bin, mean_ratings, avg_rating, CAST(coalesce(n, 0) AS BIGINT) AS n, std_rating,
       avg_rating - 1.96 * std_rating / sqrt(coalesce(n, 0)) AS ci_low,
       avg_rating + 1.96 * std_rating / sqrt(coalesce(n, 0)) AS ci_high
FROM range(10) spine LEFT JOIN s ON s.bin = spine.range""")

MEDIAN_REVIEWER_RATING_SQL = _q(_CORRECTION + """
SELECT CAST(n_reviewers AS BIGINT) AS n_reviewers, median FROM median""")

REVIEWER_HISTORIES_SQL = _q(_CORRECTION + """,
who AS (SELECT DISTINCT customer_id FROM corrected
        WHERE customer_id IS NOT NULL
          AND product_id IN (SELECT product_id FROM tracked_products WHERE list_name = 'habit_check'))
SELECT review_id, customer_id, product_id, review_date, raw_rating, time_rating FROM corrected
WHERE customer_id IN (SELECT customer_id FROM who)""")

HABIT_CORRECTED_REVIEWS_SQL = _q(_CORRECTION + """
SELECT review_id, customer_id, product_id, raw_rating, time_rating, reviewer_raw_mean, alpha, corrected_rating
FROM habit""")

CORRECTED_PRODUCT_RATINGS_SQL = _q(_CORRECTION + """
SELECT * FROM products""")

CLIP_PRODUCT_RATINGS_SQL = _q(_CORRECTION + """
SELECT product_id, corrected_rating, CASE WHEN corrected_rating > 5 THEN 5.0 ELSE corrected_rating END AS clipped_rating
FROM products""")

RESCALE_PRODUCT_RATINGS_SQL = _q(_CORRECTION + """,
m AS (SELECT count(corrected_rating) AS m FROM products),
u AS (SELECT min(v) AS upper FROM (
        SELECT corrected_rating AS v, count(*) OVER (ORDER BY corrected_rating) AS c
        FROM products WHERE corrected_rating IS NOT NULL)
      WHERE 100 * c >= 95 * (SELECT m FROM m))
SELECT product_id, corrected_rating, (SELECT upper FROM u) AS upper,
       CASE WHEN (SELECT upper FROM u) > 5 THEN corrected_rating * 5.0 / (SELECT upper FROM u)
            ELSE corrected_rating END AS rescaled_rating
FROM products""")

TRACKED_PRODUCT_CORRECTIONS_SQL = _q(_CORRECTION + """,
ids AS (SELECT DISTINCT product_id FROM tracked_products WHERE list_name = 'habit_check' AND product_id IS NOT NULL),
titles AS (SELECT product_id, arg_min(product_title, review_id) FILTER (WHERE product_title IS NOT NULL) AS title
           FROM typed WHERE product_id IN (SELECT product_id FROM ids) GROUP BY product_id)
SELECT p.product_id, t.title, p.n_reviews, p.raw_rating, p.time_rating, p.corrected_rating
FROM products p LEFT JOIN titles t USING (product_id)
WHERE p.product_id IN (SELECT product_id FROM ids)""")

CORRECTED_RATING_BY_CATEGORY_SQL = _q(_CORRECTION + """
SELECT category, CAST(count(*) AS BIGINT) AS n, avg(raw_rating) AS raw_rating, avg(time_rating) AS time_rating,
       avg(corrected_rating) AS corrected_rating FROM habit GROUP BY category""")

CORRECTED_MARKET_COMPARISON_SQL = _q(_CORRECTION + """,
pp AS (SELECT marketplace, product_id, avg(raw_rating) AS r, avg(corrected_rating) AS c FROM habit
       WHERE marketplace IN (SELECT market_code FROM marketplaces WHERE list_pos IS NOT NULL)
       GROUP BY 1, 2)
SELECT marketplace, CAST(count(c) AS BIGINT) AS n_products, avg(r) AS mean_raw, avg(c) AS mean_corrected
FROM pp GROUP BY marketplace""")

BIAS_CORRECTION_RUN_SQL = CORRECTED_PRODUCT_RATINGS_SQL

INGEST_REVIEW_FILES_SQL = TYPED_REVIEWS_SQL

_CATEGORY_REPORT_BODY = """
cal AS (
  SELECT category, part AS analysis, CAST(value AS DOUBLE) AS bucket, CAST(value AS DOUBLE) AS x, """ + _STATS + """
  FROM (SELECT * FROM parts
        UNION ALL SELECT 'year', NULL, * FROM typed WHERE review_date IS NULL
        UNION ALL SELECT 'month', NULL, * FROM typed WHERE review_date IS NULL
        UNION ALL SELECT 'dayofweek', NULL, * FROM typed WHERE review_date IS NULL
        UNION ALL SELECT 'dayofmonth', NULL, * FROM typed WHERE review_date IS NULL)
  GROUP BY 1, 2, 3, 4),
cats AS (SELECT DISTINCT category FROM typed),
v AS (SELECT category, star_rating, CAST(helpful_votes AS DOUBLE) / total_votes AS r FROM typed
      WHERE total_votes > 9 AND helpful_votes IS NOT NULL),
vr AS (SELECT category, min(r) AS lo, max(r) AS hi FROM v GROUP BY 1),
vb AS (SELECT v.*, CASE WHEN vr.hi = vr.lo THEN 0 ELSE
         (SELECT count(*) FROM range(1, 50) e(i) WHERE vr.lo + i * ((vr.hi - vr.lo) / 50) < r) END AS bin
       FROM v JOIN vr USING (category)),
vs AS (SELECT category, bin, avg(r) AS mean_ratio, avg(star_rating) AS avg_rating,
              count(star_rating) AS n, stddev_samp(star_rating) AS std_rating FROM vb GROUP BY 1, 2),
help AS (SELECT c.category, 'helpful_ratio' AS analysis, CAST(s.range AS DOUBLE) AS bucket, vs.mean_ratio AS x,
                vs.avg_rating, CAST(coalesce(vs.n, 0) AS BIGINT) AS n, vs.std_rating
         FROM cats c CROSS JOIN range(50) s LEFT JOIN vs ON vs.category IS NOT DISTINCT FROM c.category AND vs.bin = s.range),
pr AS (SELECT category, product_id, avg(star_rating) AS avg_rating, count(*) AS n_reviews FROM typed
       GROUP BY 1, 2 HAVING count(*) > 2),
pb AS (SELECT pr.*, (SELECT count(*) FROM range(1, 49) e(i) WHERE pow(10, 1 + 2 * i / 49) < n_reviews) AS bin
       FROM pr WHERE n_reviews BETWEEN 10 AND 1000),
ps AS (SELECT category, bin, avg(n_reviews) AS mean_reviews, avg(avg_rating) AS avg_rating,
              count(avg_rating) AS n, stddev_samp(avg_rating) AS std_rating FROM pb GROUP BY 1, 2),
pop AS (SELECT c.category, 'popularity' AS analysis, CAST(s.range AS DOUBLE) AS bucket, ps.mean_reviews AS x,
               ps.avg_rating, CAST(coalesce(ps.n, 0) AS BIGINT) AS n, ps.std_rating
        FROM cats c CROSS JOIN range(49) s LEFT JOIN ps ON ps.category IS NOT DISTINCT FROM c.category AND ps.bin = s.range),
tl AS (SELECT category, 'title_length' AS analysis, CAST(b AS DOUBLE) AS bucket, CAST(b AS DOUBLE) AS x, """ + _STATS + """
       FROM (SELECT *, floor(coalesce(length(review_headline), 0) / 3) * 3 AS b FROM typed) WHERE b <= 128 GROUP BY 1, 2, 3, 4),
bl AS (SELECT category, 'body_length' AS analysis, CAST(b AS DOUBLE) AS bucket, CAST(b AS DOUBLE) AS x, """ + _STATS + """
       FROM (SELECT *, floor(coalesce(length(review_body), 0) / 100) * 100 AS b FROM typed) WHERE b <= 10000 GROUP BY 1, 2, 3, 4),
allr AS (SELECT * FROM cal UNION ALL SELECT * FROM help UNION ALL SELECT * FROM pop
         UNION ALL SELECT * FROM tl UNION ALL SELECT * FROM bl)"""
_CATEGORY_REPORT = _PARTS + "," + _CATEGORY_REPORT_BODY

CATEGORY_REPORT_SQL = _q(_CATEGORY_REPORT + """
SELECT category, analysis, bucket, x, avg_rating, n, std_rating, """ + _CI + """ FROM allr""")

_MARKET_PAIRS = """
pairs AS (SELECT a.market_code AS market_a, b.market_code AS market_b FROM marketplaces a JOIN marketplaces b
          ON a.list_pos IS NOT NULL AND b.list_pos IS NOT NULL AND a.list_pos < b.list_pos),
firsts AS (SELECT marketplace, product_id, min(review_date) AS d FROM typed WHERE marketplace IS NOT NULL GROUP BY 1, 2),
shared AS (SELECT p.market_a, p.market_b, fa.product_id, greatest(fa.d, fb.d) AS start_date
           FROM pairs p JOIN firsts fa ON fa.marketplace = p.market_a
           JOIN firsts fb ON fb.marketplace = p.market_b AND fb.product_id = fa.product_id),
sides AS (SELECT market_a, market_b, product_id, start_date, market_a AS marketplace FROM shared
          UNION ALL SELECT market_a, market_b, product_id, start_date, market_b FROM shared),
pp AS (SELECT s.market_a, s.market_b, s.marketplace, s.product_id, avg(t.star_rating) AS rating
       FROM sides s JOIN typed t ON t.marketplace = s.marketplace AND t.product_id = s.product_id
       WHERE s.start_date IS NOT NULL AND t.review_date >= s.start_date
       GROUP BY 1, 2, 3, 4),
box_q AS (SELECT market_a, market_b, marketplace, CAST(count(*) AS BIGINT) AS n_products, avg(rating) AS mean_of_means,
                 quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3
          FROM pp WHERE rating IS NOT NULL GROUP BY 1, 2, 3),
box AS (SELECT q.market_a, q.market_b, q.marketplace AS market, q.n_products, q.mean_of_means, q.q1, q.median, q.q3,
               CASE WHEN q.q3 = q.q1 THEN min(s.rating)
                    ELSE least(min(s.rating) FILTER (WHERE s.rating >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) END AS whisker_low,
               CASE WHEN q.q3 = q.q1 THEN max(s.rating)
                    ELSE greatest(max(s.rating) FILTER (WHERE s.rating <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) END AS whisker_high
        FROM box_q q JOIN pp s USING (market_a, market_b, marketplace)
        WHERE s.rating IS NOT NULL
        GROUP BY q.market_a, q.market_b, q.marketplace, q.n_products, q.mean_of_means, q.q1, q.median, q.q3)"""

MARKET_PAIR_REPORT_SQL = _q(_MARKET_PAIRS + """
SELECT * FROM box""")

REFRESH_ALL_REPORTS_SQL = _q(_CORRECTION + "," + _CATEGORY_REPORT_BODY + "," + _MARKET_PAIRS + """
SELECT 'curated_reviews' AS report, CAST(count(*) AS BIGINT) AS n_rows FROM typed
UNION ALL SELECT 'category_report', CAST(count(*) AS BIGINT) FROM allr
UNION ALL SELECT 'market_pair_report', CAST(count(*) AS BIGINT) FROM box
UNION ALL SELECT 'herding_by_band', CAST(count(*) AS BIGINT) FROM herding_bands
UNION ALL SELECT 'corrected_product_ratings', CAST(count(*) AS BIGINT) FROM products""")

# ----------------------------------------------------------------------------- streaming
# What the continuously maintained results equal once every delivery has been read.

INGEST_REVIEW_STREAM_SQL = _q("""
q AS (SELECT * FROM typed)
SELECT marketplace, category, customer_id, review_id, product_id, product_title, star_rating,
       helpful_votes, total_votes, verified_purchase, review_headline, review_body, review_date,
       ingested_at FROM q""")

STREAM_DAILY_RATING_STATS_SQL = _q("""
q AS (SELECT marketplace, review_date, CAST(count(*) AS BIGINT) AS n, CAST(count(star_rating) AS BIGINT) AS n_rated,
             avg(star_rating) AS avg_rating FROM typed WHERE review_date IS NOT NULL GROUP BY 1, 2)
SELECT * FROM q""")

STREAM_PRODUCT_PROFILE_SQL = _q("""
q AS (SELECT marketplace, product_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(star_rating) AS rating,
             min(review_date) AS first_date, max(review_date) AS last_date FROM typed GROUP BY 1, 2)
SELECT * FROM q""")

STREAM_LATE_REVIEWS_SQL = r"""
WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS rn FROM review_rows) WHERE rn = 1),
f AS (
  SELECT review_id, ingested_at,
         coalesce(marketplace, upper(nullif(regexp_extract(source_file, '^reviews_([^_]+)_', 1), ''))) AS marketplace,
         CASE WHEN regexp_full_match(trim(review_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(review_date), '%Y-%m-%d') AS DATE) END AS review_date
  FROM firsts)
SELECT review_id, marketplace, review_date, ingested_at,
       CAST(floor(date_diff('microsecond', CAST(review_date AS TIMESTAMP), ingested_at) / 86400000000) AS INTEGER) AS days_late
FROM f
WHERE review_date IS NOT NULL
  AND date_diff('microsecond', CAST(review_date AS TIMESTAMP), ingested_at) > 30 * 86400000000"""

STREAM_QUARANTINE_SQL = QUARANTINE_BAD_REVIEWS_SQL

BAND_HERDING_PAIRS_SQL = _q(PRODUCTS_HERDING_ALL_PAIRS + """,
d AS (SELECT p.market_a, p.market_b, ca.product_id, ca.n AS n_a, cb.n AS n_b,
             a.f - b.f AS first_diff, a.l - b.l AS avg_diff
      FROM pairs p
      JOIN cnt_m ca ON ca.marketplace = p.market_a
      JOIN cnt_m cb ON cb.marketplace = p.market_b AND cb.product_id = ca.product_id
      JOIN fvl a ON a.marketplace = p.market_a AND a.product_id = ca.product_id
      JOIN fvl b ON b.marketplace = p.market_b AND b.product_id = ca.product_id
      WHERE a.f IS NOT NULL AND a.l IS NOT NULL AND b.f IS NOT NULL AND b.l IS NOT NULL),
inb AS (SELECT bd.band_id, bd.label, d.* FROM herding_bands bd JOIN d
        ON d.n_a > bd.min_reviews AND d.n_a < bd.max_reviews AND d.n_b > bd.min_reviews AND d.n_b < bd.max_reviews),
s AS (SELECT market_a, market_b, band_id, any_value(label) AS label, count(*) AS n,
             avg(first_diff) AS mean_x, avg(avg_diff) AS mean_y,
             regr_sxx(avg_diff, first_diff) AS sxx, regr_syy(avg_diff, first_diff) AS syy,
             regr_sxy(avg_diff, first_diff) AS sxy,
             count(*) FILTER (WHERE abs(first_diff - round(first_diff)) < 1e-9) AS n_whole,
             regr_sxx(avg_diff, first_diff) FILTER (WHERE abs(first_diff - round(first_diff)) < 1e-9) AS wsxx,
             regr_syy(avg_diff, first_diff) FILTER (WHERE abs(first_diff - round(first_diff)) < 1e-9) AS wsyy,
             regr_sxy(avg_diff, first_diff) FILTER (WHERE abs(first_diff - round(first_diff)) < 1e-9) AS wsxy
      FROM inb GROUP BY market_a, market_b, band_id)
SELECT market_a, market_b, CAST(band_id AS INTEGER) AS band_id, label, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN mean_y - sxy / sxx * mean_x END AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0) / sxx) END AS slope_se,
       CAST(n_whole AS BIGINT) AS n_whole,
       CASE WHEN n_whole >= 2 AND wsxx > 0 AND wsyy > 0 THEN wsxy / sqrt(wsxx * wsyy) END AS r_whole
FROM s""")

CATEGORY_CORRECTED_REPORT_SQL = _q(_CORRECTION + """,
cr AS (SELECT t.* REPLACE (h.corrected_rating AS star_rating) FROM typed t JOIN habit h USING (review_id)),
""" + _PARTS.replace("FROM typed", "FROM cr").replace("parts AS", "cparts AS").strip() + "," +
    _CATEGORY_REPORT_BODY.replace("FROM parts", "FROM cparts").replace("FROM typed", "FROM cr") + """
SELECT category, analysis, bucket, x, avg_rating, n, std_rating, """ + _CI + """ FROM allr""")

# ------------------------------------------------- rankings, revisions and wider comparisons

REVIEW_REVISIONS_SQL = r"""
WITH versions AS (SELECT DISTINCT * EXCLUDE (source_file) FROM review_rows),
seen AS (SELECT *, row_number() OVER w AS version, lead(ingested_at) OVER w AS valid_to, lag(v) OVER w AS b
         FROM (SELECT *, v FROM versions v) WINDOW w AS (PARTITION BY review_id ORDER BY ingested_at))
SELECT review_id, ingested_at, CAST(version AS INTEGER) AS version, valid_to,
       CASE WHEN regexp_full_match(trim(star_rating), '[0-9]+') AND try_cast(trim(star_rating) AS INTEGER) BETWEEN 1 AND 5
            THEN try_cast(trim(star_rating) AS INTEGER) END AS star_rating,
       CASE WHEN regexp_full_match(trim(helpful_votes), '[0-9]+') THEN try_cast(trim(helpful_votes) AS INTEGER) END AS helpful_votes,
       CASE WHEN regexp_full_match(trim(total_votes), '[0-9]+') THEN try_cast(trim(total_votes) AS INTEGER) END AS total_votes,
       CASE WHEN version = 1 THEN CAST([] AS VARCHAR[]) ELSE list_filter([
""" + ",\n".join(f"         CASE WHEN {c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in REVIEW_FILE_FIELDS) + """
       ], lambda x: x IS NOT NULL) END AS changed_fields
FROM seen"""

CORRECTED_RANKING_SQL = _q(_CORRECTION + """,
ranked AS (SELECT category, product_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(raw_rating) AS raw_rating,
                  avg(corrected_rating) AS corrected_rating
           FROM habit GROUP BY category, product_id
           HAVING count(*) > 2 AND avg(raw_rating) IS NOT NULL AND avg(corrected_rating) IS NOT NULL),
ranks AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY round(raw_rating, 9) DESC) AS raw_rank,
                 rank() OVER (PARTITION BY category ORDER BY round(corrected_rating, 9) DESC) AS corrected_rank FROM ranked)
SELECT *, raw_rank - corrected_rank AS rank_change FROM ranks""")

CORRECTION_AGREEMENT_SQL = _q(_CORRECTION + """,
rated AS (SELECT * FROM habit WHERE raw_rating IS NOT NULL AND time_rating IS NOT NULL AND corrected_rating IS NOT NULL),
away AS (SELECT category, product_id, raw_rating - avg(raw_rating) OVER w AS a, time_rating - avg(time_rating) OVER w AS b,
                corrected_rating - avg(corrected_rating) OVER w AS c
         FROM rated WINDOW w AS (PARTITION BY category, product_id)),
sums AS (SELECT category, count(*) AS n, count(DISTINCT product_id) AS p, sum(a * a) AS a, sum(b * b) AS b, sum(c * c) AS c
         FROM away GROUP BY category)
SELECT category, CAST(n AS BIGINT) AS n, CAST(p AS BIGINT) AS n_products, CASE WHEN n > p THEN sqrt(a / (n - p)) END AS spread_raw,
       CASE WHEN n > p THEN sqrt(b / (n - p)) END AS spread_time, CASE WHEN n > p THEN sqrt(c / (n - p)) END AS spread_corrected
FROM sums""")

STUDY_SQL_VIEWS_SQL = _q(_CORRECTION + """
SELECT 'data' AS view_name, CAST(count(*) AS BIGINT) AS n_rows FROM typed
UNION ALL SELECT 'data_' || p, (SELECT count(*) FROM offsets WHERE part = p) FROM unnest(['year', 'month', 'dayofweek', 'dayofmonth']) u(p)
UNION ALL SELECT 'data_corrected', count(*) FROM typed WHERE review_date IS NOT NULL
UNION ALL SELECT 'by_user', count(*) FROM (SELECT customer_id FROM corrected WHERE customer_id IS NOT NULL
                                          GROUP BY customer_id HAVING count(time_rating) >= 3)""")

HERDING_FIT_BAND_SQL = _q(_HERDING + """,
inb AS (SELECT b.band_id, d.* FROM herding_bands b JOIN (SELECT * FROM diffs JOIN cnt USING (product_id)) d
        ON d.n_a > b.min_reviews AND d.n_a < b.max_reviews AND d.n_b > b.min_reviews AND d.n_b < b.max_reviews),
subsets AS (SELECT 'all' AS subset, * FROM inb
            UNION ALL SELECT 'whole', * FROM inb WHERE abs(first_diff - round(first_diff)) < 1e-9),
s AS (SELECT band_id, subset, count(*) AS n, avg(first_diff) AS mx, avg(avg_diff) AS my, regr_sxx(avg_diff, first_diff) AS sxx,
             regr_syy(avg_diff, first_diff) AS syy, regr_sxy(avg_diff, first_diff) AS sxy
      FROM subsets GROUP BY 1, 2 HAVING count(*) >= 2 AND max(first_diff) - min(first_diff) > 1e-9),
f AS (SELECT r.band_id, r.subset, r.product_id, r.first_diff, r.avg_diff, my + sxy / sxx * (first_diff - mx) AS fitted,
             CASE WHEN n >= 3 THEN 1.96 * sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0)
                                               * (1.0 / n + (first_diff - mx) * (first_diff - mx) / sxx)) END AS half
      FROM subsets r LEFT JOIN s ON s.band_id = r.band_id AND s.subset = r.subset)
SELECT band_id, subset, product_id, first_diff, avg_diff, fitted, fitted - half AS band_low, fitted + half AS band_high FROM f""")

ALL_MARKET_COMPARISON_SQL = _q("""
listed AS (SELECT market_code, language FROM marketplaces WHERE list_pos IS NOT NULL),
dated AS (SELECT * FROM typed WHERE review_date IS NOT NULL AND marketplace IN (SELECT market_code FROM listed)),
starts AS (SELECT product_id, max(d) AS start_date FROM (SELECT product_id, marketplace, min(review_date) AS d FROM dated GROUP BY 1, 2)
           GROUP BY product_id HAVING count(*) = (SELECT count(*) FROM listed)),
kept AS (SELECT d.* FROM dated d JOIN starts s USING (product_id) WHERE d.review_date >= s.start_date),
pp AS (SELECT marketplace, product_id, avg(star_rating) AS rating FROM kept GROUP BY 1, 2),""" + _BOX.format(
    keys="marketplace", keys_q="marketplace", src="pp") + """
SELECT k.marketplace, l.language, k.n AS n_reviews, m.n AS n_products, m.mean AS mean_of_means,
       b.q1, b.median, b.q3, b.whisker_low, b.whisker_high
FROM (SELECT marketplace, count(*) AS n FROM kept GROUP BY 1) k JOIN listed l ON l.market_code = k.marketplace
JOIN (SELECT marketplace, count(rating) AS n, avg(rating) AS mean FROM pp GROUP BY 1) m ON m.marketplace = k.marketplace
LEFT JOIN box b ON b.marketplace = k.marketplace""")

TITLE_MARKET_REPORT_SQL = _q("""
prof AS (SELECT marketplace, product_id, product_title, min(review_date) AS d FROM typed GROUP BY 1, 2, 3),
starts AS (SELECT a.marketplace AS market_a, b.marketplace AS market_b, a.product_id, greatest(a.d, b.d) AS start_date
           FROM prof a JOIN prof b ON a.product_id = b.product_id
           JOIN marketplaces ma ON ma.market_code = a.marketplace JOIN marketplaces mb ON mb.market_code = b.marketplace
           WHERE ma.list_pos < mb.list_pos),
repeated AS (SELECT s.market_a, s.market_b, t.* FROM starts s JOIN typed t ON t.product_id = s.product_id
             AND t.marketplace IN (s.market_a, s.market_b) AND t.review_date >= s.start_date),
pp AS (SELECT market_a || ' ' || market_b || ' ' || marketplace AS k, avg(star_rating) AS rating
       FROM repeated GROUP BY market_a, market_b, marketplace, product_id, product_title),""" + _BOX.format(
    keys="k", keys_q="k", src="pp") + """
SELECT r.market_a, r.market_b, r.marketplace AS market, r.n AS n_rows, r.reviews AS n_reviews, m.n AS n_profiles,
       m.mean AS mean_of_means, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high
FROM (SELECT market_a, market_b, marketplace, market_a || ' ' || market_b || ' ' || marketplace AS k, count(*) AS n,
             count(DISTINCT review_id) AS reviews FROM repeated GROUP BY 1, 2, 3) r
JOIN (SELECT k, count(rating) AS n, avg(rating) AS mean FROM pp GROUP BY k) m USING (k) LEFT JOIN box b USING (k)""")
