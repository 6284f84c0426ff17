"""Expected-result SQL (DuckDB dialect) for the preparation queries.

Each constant states, over views named ``observations``, ``observation_lines``
and ``taxonomy``, what the query of the same name in ``preparation`` returns.
The tests run both and compare; the SQL is written independently of the Spark
plans (window ranking, ``TRY_CAST`` dates, RE2 full matches).
"""

from __future__ import annotations

CURRENT = """current AS (
  SELECT id, filename, house, year, mon, day, tid, tot, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST,
      tot DESC NULLS LAST, tid DESC NULLS LAST, filename DESC NULLS LAST,
      house DESC NULLS LAST, year DESC NULLS LAST, mon DESC NULLS LAST,
      day DESC NULLS LAST) AS rn
    FROM observations) WHERE rn = 1)"""

MONTH_CASE = """CASE mon WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
  WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9
  WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END"""

DATE_EXPR = f"""CASE WHEN year IS NOT NULL AND ({MONTH_CASE}) IS NOT NULL AND day IS NOT NULL
  THEN TRY_CAST(printf('%04d-%02d-%02d', year, {MONTH_CASE}, day) AS DATE) END"""

FACTS = f"""{CURRENT},
cleaned AS (
  SELECT id, filename, house, year, mon, day, {DATE_EXPR} AS date,
         CASE WHEN tid IN ('NULL', '') THEN NULL ELSE tid END AS tid, tot
  FROM current),
facts AS (
  SELECT id, filename, house, year, mon, day, date, tid,
         string_split(tid, ':')[1] AS s1, string_split(tid, ':')[2] AS s2,
         string_split(tid, ':')[3] AS s3, string_split(tid, ':')[4] AS s4,
         string_split(tid, ':')[5] AS s5, tot
  FROM cleaned)"""

VALID = "regexp_full_match(tid, '[A-Z]{2}[:0-9a-z]*|[0-9]{2}:[0-9]{2}')"

TAXONOMY_CODES = """tax_codes AS (
  SELECT line_no, concat_ws(':', nullif(s1, ''), nullif(s2, ''), nullif(s3, ''),
                            nullif(s4, ''), nullif(s5, '')) AS tid, thematicheading
  FROM taxonomy
  WHERE concat_ws(':', nullif(s1, ''), nullif(s2, ''), nullif(s3, ''), nullif(s4, ''),
                  nullif(s5, '')) <> '')"""

LOOKUP = f"""{TAXONOMY_CODES},
lookup AS (
  SELECT tid, line_no, thematicheading, len(string_split(tid, ':')) AS depth FROM (
    SELECT *, row_number() OVER (PARTITION BY tid ORDER BY line_no DESC) AS rn
    FROM tax_codes) WHERE rn = 1)"""


def _level(k: int, source: str = "facts") -> str:
    segs = ", ".join(f"s{i}" for i in range(1, k + 1))
    return (f"SELECT 's{k}' AS level, date, house, concat_ws(':', {segs}) AS tid, "
            f"CAST(coalesce(sum(tot), 0) AS BIGINT) AS total_count FROM {source} "
            f"WHERE s{k} IS NOT NULL GROUP BY date, house, {segs}")


LEVELS = "levels AS (\n" + "\nUNION ALL\n".join(_level(k) for k in range(1, 6)) + ")"

CURRENT_OBSERVATIONS_SQL = f"WITH {CURRENT} SELECT * FROM current"

DELIVERY_CHANGES_SQL = """
SELECT id, count(DISTINCT loaded_at) AS deliveries, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(DISTINCT tot) AS tot_values,
       count(DISTINCT tot) > 1 AS changed
FROM observations GROUP BY id HAVING count(DISTINCT loaded_at) >= 2"""

PUBLISHED_TOTALS_SQL = f"""
WITH best AS (
  SELECT *, CAST(loaded_at AS DATE) AS landed FROM observations
  QUALIFY row_number() OVER (PARTITION BY id, CAST(loaded_at AS DATE) ORDER BY loaded_at DESC,
    tot DESC NULLS LAST, tid DESC NULLS LAST, filename DESC NULLS LAST, house DESC NULLS LAST,
    year DESC NULLS LAST, mon DESC NULLS LAST, day DESC NULLS LAST) = 1),
valid AS (
  SELECT {DATE_EXPR} AS date, house, coalesce(tot, 0) AS tot, landed,
         coalesce(lead(landed) OVER (PARTITION BY id ORDER BY landed), DATE '9999-12-31') AS until
  FROM best),
states AS (
  SELECT g.date, g.house, d.landed AS landing_date,
         coalesce(sum(v.tot), 0) AS total_count, count(v.landed) AS facts
  FROM (SELECT DISTINCT date, house FROM valid) g
  CROSS JOIN (SELECT DISTINCT landed FROM valid) d
  LEFT JOIN valid v ON coalesce(v.date, DATE '0001-01-01') = coalesce(g.date, DATE '0001-01-01')
    AND coalesce(v.house, '') = coalesce(g.house, '') AND v.landed <= d.landed AND d.landed < v.until
  GROUP BY ALL),
steps AS (
  SELECT *, lag(total_count, 1, 0) OVER w AS old_total, lag(facts, 1, 0) OVER w AS old_facts
  FROM states WINDOW w AS (PARTITION BY date, house ORDER BY landing_date))
SELECT date, house, landing_date, CAST(total_count AS BIGINT) AS total_count, facts,
       CAST(total_count - old_total AS BIGINT) AS change
FROM steps WHERE total_count <> old_total OR facts <> old_facts"""

RECONCILE_DELIVERIES_SQL = r"""
WITH landings AS (
  SELECT filename AS file_name, loaded_at, false AS feed, count(DISTINCT id) AS landed_rows
  FROM observations GROUP BY filename, loaded_at
  UNION ALL
  SELECT csv_file, NULL, true, count(DISTINCT CASE WHEN line_no <> 1 THEN nullif(regexp_replace(text, '\r$', ''), '') END)
  FROM observation_lines GROUP BY csv_file),
matched AS (
  SELECT d.delivery_id, coalesce(d.file_name, l.file_name) AS file_name, coalesce(d.loaded_at, l.loaded_at) AS loaded_at,
         d.row_count, l.landed_rows, l.file_name IS NOT NULL AS has_landing,
         max(d.delivery_id) OVER (PARTITION BY l.file_name, l.loaded_at, l.feed) AS newest
  FROM deliveries d FULL JOIN landings l
    ON d.file_name = l.file_name AND d.loaded_at IS NOT NULL AND (l.feed OR d.loaded_at = l.loaded_at))
SELECT delivery_id, file_name, loaded_at, row_count, landed_rows,
       CASE WHEN delivery_id IS NULL THEN 'unannounced' WHEN NOT has_landing THEN 'missing'
            WHEN newest > delivery_id THEN 'superseded' WHEN row_count IS NULL THEN 'uncounted'
            WHEN landed_rows < row_count THEN 'short' WHEN landed_rows > row_count THEN 'surplus'
            ELSE 'complete' END AS status
FROM matched"""

DEBATE_KEY_THEMES_SQL = f"""WITH {FACTS}, {LOOKUP},
a AS (SELECT filename, s1 || ':' || s2 AS tid, CAST(coalesce(sum(tot), 0) AS DOUBLE) AS a
      FROM facts WHERE s2 IS NOT NULL GROUP BY ALL),
abcd AS (
  SELECT filename, tid, a, sum(a) OVER (PARTITION BY tid) - a AS b, sum(a) OVER (PARTITION BY filename) AS c,
         sum(a) OVER () - sum(a) OVER (PARTITION BY filename) AS d FROM a),
expected AS (SELECT *, c * (a + b) / (c + d) AS e1, d * (a + b) / (c + d) AS e2 FROM abcd WHERE a > 0),
scored AS (
  SELECT filename, tid, a, 2 * (a * ln(a / e1) + CASE WHEN b > 0 THEN b * ln(b / e2) ELSE 0 END) AS log_likelihood
  FROM expected WHERE a * (c + d) > c * (a + b)),
top AS (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY round(log_likelihood, 9) DESC, tid) AS position
  FROM scored WHERE log_likelihood >= 3.84)
SELECT filename, CAST(position AS INTEGER) AS position, tid, thematicheading, CAST(a AS BIGINT) AS count, log_likelihood
FROM top LEFT JOIN lookup USING (tid) WHERE position <= 10"""

VALIDATED_RAW_SQL = f"WITH {FACTS} SELECT * FROM facts"

SPLIT_HIERARCHY_SQL = f"""WITH {FACTS}
SELECT id, tid, CAST(coalesce(len(string_split(tid, ':')), 0) AS INTEGER) AS depth,
       s1, s2, s3, s4, s5 FROM facts"""

ASSEMBLE_DATE_SQL = f"""WITH {CURRENT}
SELECT id, year, mon, day, CAST({MONTH_CASE} AS INTEGER) AS month, {DATE_EXPR} AS date
FROM current"""

INVALID_CODES_SQL = f"""WITH {FACTS}
SELECT id, tid, CASE WHEN tid IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM facts WHERE tid IS NULL OR NOT {VALID}"""

INVALID_CODE_SAMPLE_SQL = f"""WITH {FACTS}
SELECT id, tid, CASE WHEN tid IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM facts WHERE tid IS NULL OR NOT {VALID} ORDER BY id LIMIT 10"""

_NULL_COLS = ("id", "filename", "house", "year", "mon", "day", "date", "tid",
              "s1", "s2", "s3", "s4", "s5", "tot")

NULL_PROFILE_SQL = f"WITH {FACTS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(100.0 * count(*) FILTER "
    f"(WHERE {c} IS NULL) / count(*), 2) END AS pct FROM facts" for c in _NULL_COLS)

CALENDAR_PROFILE_SQL = f"""WITH {FACTS}
SELECT list_sort(list_distinct(list(year))) AS years,
       list_sort(list_distinct(list(mon))) AS months,
       min(day) AS min_day, max(day) AS max_day, min(date) AS min_date, max(date) AS max_date
FROM facts"""

CODE_PROFILE_SQL = f"""WITH {FACTS}
SELECT count(DISTINCT tid) AS distinct_codes, count(*) FILTER (WHERE tid IS NULL) AS missing_codes
FROM facts"""

MEASURE_PROFILE_SQL = f"""WITH {FACTS}
SELECT count(*) AS rows, CAST(coalesce(sum(tot), 0) AS BIGINT) AS total_tot,
       avg(tot) AS mean_tot, quantile_cont(tot, 0.5) AS median_tot FROM facts"""

HOUSE_DISTRIBUTION_SQL = f"""WITH {FACTS}
SELECT house, count(*) AS rows,
       round_even(100.0 * count(*) / (SELECT count(*) FROM facts), 2) AS pct
FROM facts WHERE house IS NOT NULL GROUP BY house"""

LEVEL_PROFILE_SQL = f"WITH {FACTS}\n" + "\nUNION ALL\n".join(
    f"SELECT 's{k}' AS level, count(s{k}) AS non_null, count(DISTINCT s{k}) AS unique_segments "
    f"FROM facts" for k in range(1, 6))

DESCRIBE_TABLE_SQL = f"WITH {FACTS}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, "
    f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM facts" for c in ("id", "year", "day", "tot"))

TOP_CODES_SQL = f"""WITH {FACTS}, counted AS (
  SELECT tid, count(*) AS rows FROM facts WHERE tid IS NOT NULL GROUP BY tid)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, tid) AS INTEGER) AS position, tid, rows,
       round_even(100.0 * rows / (SELECT count(*) FROM facts), 2) AS pct
FROM counted ORDER BY rows DESC, tid LIMIT 10"""

HEAD_ROWS_SQL = f"WITH {FACTS} SELECT * FROM facts ORDER BY id LIMIT 10"

TAXONOMY_CODES_SQL = f"WITH {TAXONOMY_CODES} SELECT * FROM tax_codes"

TAXONOMY_LOOKUP_SQL = f"WITH {LOOKUP} SELECT * FROM lookup"

TAXONOMY_DUPLICATES_SQL = f"""WITH {TAXONOMY_CODES}
SELECT tid, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       count(DISTINCT thematicheading) AS headings,
       (SELECT t.thematicheading FROM tax_codes t WHERE t.tid = g.tid
        ORDER BY t.line_no DESC LIMIT 1) AS kept_heading
FROM tax_codes g GROUP BY tid HAVING count(*) >= 2"""

DISTINCT_CODES_SQL = f"WITH {FACTS} SELECT tid, count(*) AS rows FROM facts GROUP BY tid"

MATCHED_CODES_SQL = f"""WITH {FACTS}, {LOOKUP}
SELECT DISTINCT f.tid, l.thematicheading FROM facts f JOIN lookup l ON f.tid = l.tid"""

UNMATCHED_CODES_SQL = f"""WITH {FACTS}, {LOOKUP}
SELECT tid, count(*) AS rows FROM facts
WHERE tid IS NULL OR tid NOT IN (SELECT tid FROM lookup) GROUP BY tid"""

UNMATCHED_CODE_SAMPLE_SQL = f"""WITH {FACTS}, {LOOKUP}, u AS (
  SELECT DISTINCT tid FROM facts WHERE tid IS NOT NULL AND tid NOT IN (SELECT tid FROM lookup))
SELECT CAST(row_number() OVER (ORDER BY tid) AS INTEGER) AS position, tid
FROM u ORDER BY tid LIMIT 20"""

TAXONOMY_COVERAGE_SQL = f"""WITH {FACTS}, {LOOKUP},
d AS (SELECT DISTINCT tid FROM facts),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE tid IN (SELECT tid FROM lookup)) AS m FROM d)
SELECT n AS codes_in_data, (SELECT count(*) FROM lookup) AS codes_in_taxonomy, m AS matched,
       n - m AS unmatched,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even(100.0 * m / n, 1) END AS matched_pct,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even(100.0 * (n - m) / n, 1) END AS unmatched_pct
FROM c"""

DAILY_FULL_TID_SQL = f"""WITH {FACTS}
SELECT date, house, tid, string_split(tid, ':')[1] AS s1, string_split(tid, ':')[2] AS s2,
       string_split(tid, ':')[3] AS s3, string_split(tid, ':')[4] AS s4,
       string_split(tid, ':')[5] AS s5, CAST(coalesce(sum(tot), 0) AS BIGINT) AS total_count
FROM facts GROUP BY date, house, tid"""


def _daily_sk(k: int) -> str:
    segs = ", ".join(f"s{i}" for i in range(1, k + 1))
    return (f"WITH {FACTS}\nSELECT date, house, {segs}, "
            f"CAST(coalesce(sum(tot), 0) AS BIGINT) AS total_count FROM facts "
            f"WHERE s{k} IS NOT NULL GROUP BY date, house, {segs}")


DAILY_S1_SQL = _daily_sk(1)
DAILY_S2_SQL = _daily_sk(2)
DAILY_S3_SQL = _daily_sk(3)
DAILY_S4_SQL = _daily_sk(4)
DAILY_S5_SQL = _daily_sk(5)

PREPARE_ROLLUPS_SQL = f"""WITH {FACTS}, {LEVELS}
SELECT 'full' AS level, date, house, tid, CAST(coalesce(sum(tot), 0) AS BIGINT) AS total_count
FROM facts GROUP BY date, house, tid
UNION ALL SELECT level, date, house, tid, total_count FROM levels"""

FEED_FIELD = '"(?:[^"]|"")*"|[^,"]*'

FEED = f"""body AS (
  SELECT csv_file, line_no, text, regexp_replace(text, '\\r$', '') AS b
  FROM observation_lines WHERE line_no <> 1),
framed AS (
  SELECT *, regexp_extract_all(',' || b, ',({FEED_FIELD})', 0) AS m,
            regexp_extract_all(',' || b, ',({FEED_FIELD})', 1) AS f
  FROM body WHERE b <> ''),
fields AS (
  SELECT csv_file, line_no, text, array_to_string(m, '') = ',' || b AS whole,
         list_transform(f, lambda x: CASE WHEN starts_with(x, '"')
              THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END) AS v
  FROM framed),
vals AS (
  SELECT csv_file, line_no, text, whole, len(v) AS nf,
         nullif(nullif(v[1], 'NULL'), '') AS id, nullif(nullif(v[2], 'NULL'), '') AS filename,
         nullif(nullif(v[3], 'NULL'), '') AS house, nullif(nullif(v[4], 'NULL'), '') AS year,
         nullif(nullif(v[5], 'NULL'), '') AS mon, nullif(nullif(v[6], 'NULL'), '') AS day,
         nullif(nullif(v[7], 'NULL'), '') AS tid, nullif(nullif(v[8], 'NULL'), '') AS tot
  FROM fields),
trimmed AS (
  SELECT *, trim(id, ' ') AS tid_, trim(year, ' ') AS ty, trim(day, ' ') AS td,
         trim(tot, ' ') AS tt FROM vals),
classified AS (
  SELECT *, CASE
    WHEN NOT whole OR nf <> 8 THEN 'fields'
    WHEN NOT ((id IS NULL OR regexp_full_match(tid_, '-?[0-9]{{1,18}}'))
          AND (year IS NULL OR (regexp_full_match(ty, '-?[0-9]{{1,18}}')
               AND TRY_CAST(ty AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
          AND (day IS NULL OR (regexp_full_match(td, '-?[0-9]{{1,18}}')
               AND TRY_CAST(td AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
          AND (tot IS NULL OR regexp_full_match(tt, '-?[0-9]{{1,18}}'))) THEN 'number'
    END AS reason
  FROM trimmed)"""

PARSE_OBSERVATION_LINES_SQL = f"""WITH {FEED}
SELECT csv_file, line_no, CAST(tid_ AS BIGINT) AS id, filename, house,
       CAST(ty AS INTEGER) AS year, mon, CAST(td AS INTEGER) AS day, tid,
       CAST(tt AS BIGINT) AS tot
FROM classified WHERE reason IS NULL"""

QUARANTINED_LINES_SQL = f"""WITH {FEED}
SELECT csv_file, line_no, text, reason FROM classified WHERE reason IS NOT NULL"""

CSV_FEED_ROLLUP_SQL = f"""WITH {FEED},
parsed AS (
  SELECT filename, house, CAST(ty AS INTEGER) AS year, mon, CAST(td AS INTEGER) AS day,
         tid, CAST(tt AS BIGINT) AS tot FROM classified WHERE reason IS NULL),
rows AS (SELECT house, {DATE_EXPR} AS date, tid, tot FROM parsed)
SELECT date, house, tid, string_split(tid, ':')[1] AS s1, string_split(tid, ':')[2] AS s2,
       string_split(tid, ':')[3] AS s3, string_split(tid, ':')[4] AS s4,
       string_split(tid, ':')[5] AS s5, CAST(coalesce(sum(tot), 0) AS BIGINT) AS total_count
FROM rows GROUP BY date, house, tid"""

MERGE_FEEDS_SQL = f"""WITH {FEED},
landed AS (SELECT * FROM deliveries WHERE loaded_at IS NOT NULL),
versions AS (
  SELECT id, filename, house, year, mon, day, tid, tot, loaded_at AS landed_at,
         (SELECT max(delivery_id) FROM landed l WHERE l.file_name = o.filename AND l.loaded_at = o.loaded_at) AS delivery_id
  FROM observations o
  UNION ALL
  SELECT CAST(tid_ AS BIGINT), filename, house, CAST(ty AS INTEGER), mon, CAST(td AS INTEGER), tid, CAST(tt AS BIGINT),
         NULL, (SELECT max(delivery_id) FROM landed l WHERE l.file_name = c.csv_file)
  FROM classified c WHERE reason IS NULL AND id IS NOT NULL),
dated AS (
  SELECT v.* EXCLUDE (landed_at), d.exported_at, coalesce(landed_at, d.loaded_at) AS loaded_at
  FROM versions v LEFT JOIN deliveries d USING (delivery_id) WHERE d.withdrawn IS NOT TRUE)
SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST,
  loaded_at DESC NULLS LAST, tot DESC NULLS LAST, tid DESC NULLS LAST, filename DESC NULLS LAST, house DESC NULLS LAST,
  year DESC NULLS LAST, mon DESC NULLS LAST, day DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1"""

ORACLES = {
    "merge_feeds": MERGE_FEEDS_SQL,
    "current_observations": CURRENT_OBSERVATIONS_SQL,
    "delivery_changes": DELIVERY_CHANGES_SQL,
    "published_totals": PUBLISHED_TOTALS_SQL,
    "reconcile_deliveries": RECONCILE_DELIVERIES_SQL,
    "debate_key_themes": DEBATE_KEY_THEMES_SQL,
    "validated_raw": VALIDATED_RAW_SQL,
    "split_hierarchy": SPLIT_HIERARCHY_SQL,
    "assemble_date": ASSEMBLE_DATE_SQL,
    "invalid_codes": INVALID_CODES_SQL,
    "invalid_code_sample": INVALID_CODE_SAMPLE_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "calendar_profile": CALENDAR_PROFILE_SQL,
    "code_profile": CODE_PROFILE_SQL,
    "measure_profile": MEASURE_PROFILE_SQL,
    "house_distribution": HOUSE_DISTRIBUTION_SQL,
    "level_profile": LEVEL_PROFILE_SQL,
    "describe_table": DESCRIBE_TABLE_SQL,
    "top_codes": TOP_CODES_SQL,
    "head_rows": HEAD_ROWS_SQL,
    "taxonomy_codes": TAXONOMY_CODES_SQL,
    "taxonomy_lookup": TAXONOMY_LOOKUP_SQL,
    "taxonomy_duplicates": TAXONOMY_DUPLICATES_SQL,
    "distinct_codes": DISTINCT_CODES_SQL,
    "matched_codes": MATCHED_CODES_SQL,
    "unmatched_codes": UNMATCHED_CODES_SQL,
    "unmatched_code_sample": UNMATCHED_CODE_SAMPLE_SQL,
    "taxonomy_coverage": TAXONOMY_COVERAGE_SQL,
    "daily_full_tid": DAILY_FULL_TID_SQL,
    "daily_s1": DAILY_S1_SQL,
    "daily_s2": DAILY_S2_SQL,
    "daily_s3": DAILY_S3_SQL,
    "daily_s4": DAILY_S4_SQL,
    "daily_s5": DAILY_S5_SQL,
    "prepare_rollups": PREPARE_ROLLUPS_SQL,
    "parse_observation_lines": PARSE_OBSERVATION_LINES_SQL,
    "quarantined_lines": QUARANTINED_LINES_SQL,
    "csv_feed_rollup": CSV_FEED_ROLLUP_SQL,
}
