"""Expected-result SQL (DuckDB dialect) for the detection queries in ``detection``.

Baselines use ``avg``, ``stddev_samp`` and ``quantile_cont``; flags are decided
on exact 128-bit integer moments, as the Spark plans do with decimals.
"""

from __future__ import annotations

from themetide.plans.preparation_sql import FACTS, LEVELS

ACTIVE = """active AS (
  SELECT level, date, CAST(sum(total_count) AS BIGINT) AS total_count FROM levels
  WHERE date IS NOT NULL GROUP BY level, date HAVING sum(total_count) > 0)"""

HOUSE_ROWS = """house_rows AS (
  SELECT l.* FROM levels l JOIN active a ON l.level = a.level AND l.date = a.date
  WHERE l.house IS NOT NULL)"""


def _stats(keys: str, source: str) -> str:
    return f"""SELECT {keys}, count(*) AS n, sum(CAST(total_count AS HUGEINT)) AS s,
         sum(CAST(total_count AS HUGEINT) * total_count) AS q, avg(total_count) AS mean,
         CASE WHEN stddev_samp(total_count) IS NULL OR stddev_samp(total_count) = 0 THEN 1.0
              ELSE stddev_samp(total_count) END AS sd,
         quantile_cont(total_count, 0.5) AS med, quantile_cont(total_count, 0.95) AS p95
  FROM {source} GROUP BY {keys}"""


HOUSE_STATS = f"house_stats AS ({_stats('level, house, tid', 'house_rows')})"
POOLED_STATS = f"pooled_stats AS ({_stats('level, tid', 'levels')})"

FLAG = """(st.n * st.q - st.s * st.s > 0
      AND (st.n * r.total_count - st.s) * (st.n * r.total_count - st.s) * (st.n - 1)
          > 4 * st.n * (st.n * st.q - st.s * st.s))"""

BASE = f"WITH {FACTS}, {LEVELS}, {ACTIVE}, {HOUSE_ROWS}, {HOUSE_STATS}, {POOLED_STATS}"

HOUSE_SCORES = """house_scores AS (
  SELECT r.level, r.date, r.house, r.tid, r.total_count AS count, st.mean,
         st.sd AS std_dev, st.med AS median, st.p95 AS percentile_95,
         (r.total_count - st.mean) / st.sd AS z_score, """ + FLAG + """ AS is_anomaly
  FROM house_rows r JOIN house_stats st
    ON r.level = st.level AND r.house = st.house AND r.tid = st.tid
  WHERE st.n >= 10)"""

POOLED_SCORES = """pooled_scores AS (
  SELECT r.level, r.date, r.house, r.tid, r.total_count AS count, st.mean AS mean_count,
         st.sd AS std_count, st.med AS median_count, st.p95 AS p95_count,
         (r.total_count - st.mean) / st.sd AS z_score, """ + FLAG + """ AS is_anomaly,
         dayname(r.date) AS day_of_week
  FROM levels r JOIN pooled_stats st ON r.level = st.level AND r.tid = st.tid
  WHERE st.n >= 2)"""

RECORDS = """records AS (
  SELECT level, date, house, tid, count, mean, z_score FROM house_scores WHERE is_anomaly)"""

BY_DATE = """by_date AS (SELECT date, count(*) AS anomaly_count FROM records GROUP BY date)"""

ROLLING = """rolling AS (
  SELECT date, anomaly_count, CAST(sum(anomaly_count) OVER (ORDER BY date
         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7day FROM by_date)"""

WEEKS = """weeks AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start,
         CAST(date_trunc('week', date) AS DATE) + 6 AS week_end, count(*) AS anomaly_count
  FROM pooled_scores WHERE is_anomaly AND date IS NOT NULL GROUP BY 1, 2)"""

H = f"{BASE}, {HOUSE_SCORES}, {RECORDS}"
PO = f"{BASE}, {POOLED_SCORES}"

ACTIVE_DAYS_SQL = f"{BASE} SELECT * FROM active"

HOUSE_BASELINE_SQL = f"""{BASE}
SELECT level, house, tid, n AS observation_count, mean, sd AS std_dev, med AS median,
       p95 AS percentile_95 FROM house_stats"""

POOLED_BASELINE_SQL = f"""{BASE}
SELECT level, tid, n AS num_occurrences, mean AS mean_count, sd AS std_count,
       med AS median_count, p95 AS p95_count FROM pooled_stats"""

BASELINE_SUPPORT_SQL = f"""{BASE},
lv(level) AS (VALUES ('s1'), ('s2'), ('s3'), ('s4'), ('s5')),
ser AS (SELECT level, count(*) AS series_total, count(*) FILTER (WHERE n >= 10) AS series_kept,
               avg(n) FILTER (WHERE n >= 10) AS mean_rows, sum(n) AS active_rows
        FROM house_stats GROUP BY level),
days AS (SELECT level, count(*) AS active_days FROM active GROUP BY level)
SELECT lv.level, coalesce(series_total, 0) AS series_total,
       coalesce(series_kept, 0) AS series_kept, mean_rows AS mean_rows_per_kept_series,
       coalesce(active_days, 0) AS active_days, CAST(coalesce(active_rows, 0) AS BIGINT) AS active_rows
FROM lv LEFT JOIN ser USING (level) LEFT JOIN days USING (level)"""

HOUSE_SCORES_SQL = f"{H} SELECT * FROM house_scores"

POOLED_SCORES_SQL = f"{PO} SELECT * FROM pooled_scores"

ANOMALY_RECORDS_SQL = f"{H} SELECT * FROM records"

ANOMALIES_BY_CODE_SQL = f"{H} SELECT level, tid, count(*) AS anomaly_count FROM records GROUP BY ALL"

ANOMALIES_BY_DATE_SQL = f"{H}, {BY_DATE} SELECT * FROM by_date"

ANOMALY_TOTALS_SQL = f"""{H}
SELECT count(*) AS total_anomalies, count(DISTINCT (level, tid)) AS unique_tids_with_anomalies,
       count(DISTINCT date) AS unique_dates_with_anomalies, 2.0 AS z_threshold,
       10 AS min_observations FROM records"""

ROLLING_ANOMALY_COUNTS_SQL = f"{H}, {BY_DATE}, {ROLLING} SELECT * FROM rolling"

ANOMALY_CLUSTERS_SQL = f"""{H}, {BY_DATE}, {ROLLING}
SELECT CAST(row_number() OVER (ORDER BY rolling_7day DESC, date) AS INTEGER) AS position,
       date AS center_date, rolling_7day AS anomaly_count_7day_window,
       anomaly_count AS anomaly_count_single_day
FROM rolling ORDER BY rolling_7day DESC, date LIMIT 10"""

TOP_ANOMALIES_SQL = f"""{H}
SELECT CAST(row_number() OVER (ORDER BY abs(z_score) DESC, level, date, house, tid) AS INTEGER)
         AS position, date, house, level, tid, count, mean, z_score, abs(z_score) AS abs_z_score
FROM records ORDER BY abs(z_score) DESC, level, date, house, tid LIMIT 50"""

TOP_ANOMALOUS_CODES_SQL = f"""{H}, c AS (SELECT level, tid, count(*) AS n FROM records GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, level, tid) AS INTEGER) AS position,
       level || ':' || tid AS tid, n AS anomaly_count
FROM c ORDER BY n DESC, level, tid LIMIT 50"""

TOP_ANOMALOUS_DATES_SQL = f"""{H}, {BY_DATE}
SELECT CAST(row_number() OVER (ORDER BY anomaly_count DESC, date) AS INTEGER) AS position,
       date, anomaly_count FROM by_date ORDER BY anomaly_count DESC, date LIMIT 50"""

ANOMALIES_BY_WEEK_SQL = f"{PO}, {WEEKS} SELECT * FROM weeks"

TOP_WEEKS_SQL = f"""{PO}, {WEEKS}
SELECT CAST(row_number() OVER (ORDER BY anomaly_count DESC, week_start) AS INTEGER) AS position,
       week_start, week_end, anomaly_count
FROM weeks ORDER BY anomaly_count DESC, week_start LIMIT 10"""

TOP_SPIKES_SQL = f"""{PO}, f AS (
  SELECT level, date, house, tid, count, mean_count, z_score,
         CAST(rank() OVER (ORDER BY z_score DESC) AS INTEGER) AS rank
  FROM pooled_scores WHERE is_anomaly)
SELECT * FROM f WHERE rank <= 50"""

TOP_POOLED_CODES_SQL = f"""{PO}, c AS (
  SELECT level, tid, count(*) AS n FROM pooled_scores WHERE is_anomaly GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, level, tid) AS INTEGER) AS position,
       level, tid, n AS anomaly_count FROM c ORDER BY n DESC, level, tid LIMIT 30"""

LEVEL_SUMMARY_SQL = f"""{PO},
lv(level) AS (VALUES ('s1'), ('s2'), ('s3'), ('s4'), ('s5')),
sc AS (SELECT level, count(*) AS rows, count(*) FILTER (WHERE is_anomaly) AS anomalies,
              avg(abs(z_score)) FILTER (WHERE is_anomaly) AS a,
              max(abs(z_score)) FILTER (WHERE is_anomaly) AS m
       FROM pooled_scores GROUP BY level),
se AS (SELECT level, count(*) AS u FROM pooled_stats WHERE n >= 2 GROUP BY level)
SELECT lv.level, coalesce(rows, 0) AS total_observations, coalesce(anomalies, 0) AS total_anomalies,
       printf('%.2f%%', CASE WHEN coalesce(rows, 0) = 0 THEN 0
              ELSE round_even(CAST(100 * anomalies AS DECIMAL(38, 10)) / rows, 2) END)
         AS anomaly_rate,
       coalesce(u, 0) AS unique_tids, coalesce(a, 0.0) AS avg_z_score_absolute,
       coalesce(m, 0.0) AS max_z_score_absolute
FROM lv LEFT JOIN sc USING (level) LEFT JOIN se USING (level)"""

HOUSE_SHARE_BY_CODE_SQL = f"""{BASE}
SELECT level, date, house, tid, total_count,
       CAST(sum(total_count) OVER (PARTITION BY level, date, tid) AS BIGINT) AS day_total,
       CASE WHEN sum(total_count) OVER (PARTITION BY level, date, tid) = 0 THEN NULL
            ELSE total_count / sum(total_count) OVER (PARTITION BY level, date, tid) END AS share
FROM levels"""

SERIES_HISTORY_SQL = f"""{BASE},
h AS (
  SELECT level, date, house, tid, total_count AS count,
         count(*) OVER w AS n,
         coalesce(sum(CAST(total_count AS HUGEINT)) OVER w, 0) AS s,
         coalesce(sum(CAST(total_count AS HUGEINT) * total_count) OVER w, 0) AS q,
         avg(total_count) OVER w AS m, stddev_samp(total_count) OVER w AS sd
  FROM house_rows
  WINDOW w AS (PARTITION BY level, house, tid ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT level, date, house, tid, count, n AS prior_days, m AS prior_mean,
       CASE WHEN n = 0 THEN NULL WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END AS prior_std,
       CASE WHEN n >= 10 THEN (count - m) / CASE WHEN sd IS NULL OR sd = 0 THEN 1.0 ELSE sd END
       END AS z_score,
       coalesce(n >= 10 AND CASE WHEN n * q - s * s > 0
                THEN (n * count - s) * (n * count - s) * (n - 1) > 4 * n * (n * q - s * s)
                ELSE (n * count - s) * (n * count - s) > 4 * n * n END, false) AS is_anomaly
FROM h"""

THEME_SHIFTS_SQL = f"""WITH {FACTS}, {LEVELS},
days AS (
  SELECT house, date, row_number() OVER (PARTITION BY house ORDER BY date) AS k, count(*) OVER (PARTITION BY house) AS n
  FROM (SELECT DISTINCT house, date FROM levels WHERE level = 's1' AND house IS NOT NULL AND date IS NOT NULL)),
filled AS (
  SELECT s.level, s.house, s.tid, d.date, d.k, d.n, CAST(coalesce(l.total_count, 0) AS HUGEINT) AS c
  FROM (SELECT DISTINCT level, house, tid FROM levels WHERE date IS NOT NULL) s JOIN days d ON s.house = d.house AND d.n >= 20
  LEFT JOIN levels l ON l.level = s.level AND l.house = s.house AND l.tid = s.tid AND l.date = d.date),
sums AS (
  SELECT *, coalesce(sum(c) OVER (w ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS a,
         sum(c) OVER w AS t, sum(c * c) OVER w AS q
  FROM filled WINDOW w AS (PARTITION BY level, house, tid)),
splits AS (SELECT *, k - 1 AS m, n * a - (k - 1) * t AS apart FROM sums WHERE k - 1 BETWEEN 10 AND n - 10)
SELECT level, house, tid, date AS shift_date, a / m AS mean_before, (t - a) / (n - m) AS mean_after,
       CASE WHEN n * q = t * t THEN 0.0 ELSE CAST(apart * apart AS DOUBLE) / (m * (n - m)) / CAST(n * q - t * t AS DOUBLE) END AS explained
FROM splits QUALIFY row_number() OVER (PARTITION BY level, house, tid
  ORDER BY CAST(apart * apart AS HUGEINT) * 1000000000000 // CAST(m * (n - m) AS HUGEINT) DESC, k) = 1"""

ORACLES = {
    "theme_shifts": THEME_SHIFTS_SQL,
    "series_history": SERIES_HISTORY_SQL,
    "house_share_by_code": HOUSE_SHARE_BY_CODE_SQL,
    "active_days": ACTIVE_DAYS_SQL,
    "house_baseline": HOUSE_BASELINE_SQL,
    "pooled_baseline": POOLED_BASELINE_SQL,
    "baseline_support": BASELINE_SUPPORT_SQL,
    "house_scores": HOUSE_SCORES_SQL,
    "pooled_scores": POOLED_SCORES_SQL,
    "anomaly_records": ANOMALY_RECORDS_SQL,
    "anomalies_by_code": ANOMALIES_BY_CODE_SQL,
    "anomalies_by_date": ANOMALIES_BY_DATE_SQL,
    "anomaly_totals": ANOMALY_TOTALS_SQL,
    "rolling_anomaly_counts": ROLLING_ANOMALY_COUNTS_SQL,
    "anomaly_clusters": ANOMALY_CLUSTERS_SQL,
    "top_anomalies": TOP_ANOMALIES_SQL,
    "top_anomalous_codes": TOP_ANOMALOUS_CODES_SQL,
    "top_anomalous_dates": TOP_ANOMALOUS_DATES_SQL,
    "anomalies_by_week": ANOMALIES_BY_WEEK_SQL,
    "top_weeks": TOP_WEEKS_SQL,
    "top_spikes": TOP_SPIKES_SQL,
    "top_pooled_codes": TOP_POOLED_CODES_SQL,
    "level_summary": LEVEL_SUMMARY_SQL,
}
