"""Plain SQL statements of what the warehouse jobs compute, for cross-checking.

Each constant is one self-contained statement in DuckDB's dialect over the six source
tables registered as views under their own names. They state the results directly
(correlated subqueries, brute-force month loops) rather than the way the Spark jobs
compute them, so agreement between the two is evidence for both. They are meant for
small test tables.
"""

from __future__ import annotations


def _txt(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR trim({c}) = '' OR {c} IN ('NaN','NaT','NA','N/A') THEN NULL ELSE {c} END"


def _date(c: str) -> str:
    return (f"(CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_strptime(trim({c}), '%Y-%m-%d') "
            f"WHEN regexp_matches(trim({c}), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN try_strptime(trim({c}), '%d/%m/%Y') END)::DATE")


def _flag(c: str) -> str:
    return (f"CASE WHEN lower({c}) IN ('t','true') THEN true "
            f"WHEN lower({c}) IN ('f','false') THEN false END")


def _money(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE TRY_CAST({c} AS DECIMAL(18,2)) END"


def _whole(c: str) -> str:
    d = f"TRY_CAST(trim({c}) AS DECIMAL(38,6))"
    return f"CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END"


def _round_mean(x: str, scale: int, filt: str = "") -> str:
    """Mean of a 2-place decimal rounded half away from zero to ``scale`` places, exactly."""
    p = f"(sum(({x}) * 100){filt})::HUGEINT"
    q = f"(count({x}){filt} * {10 ** (2 - scale)})"
    return (f"(CASE WHEN count({x}){filt} > 0 THEN sign({p}) * ((2 * abs({p}) + {q}) // (2 * {q})) END"
            f" / {10 ** scale})")


_SCORES = ["review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
           "review_scores_checkin", "review_scores_communication", "review_scores_value"]

# Rows of each source file's latest load.
CURRENT_ROWS = """
cur AS (
  SELECT s.* FROM listing_scrapes s
  JOIN (SELECT source_file, max(loaded_at) AS loaded_at FROM listing_scrapes GROUP BY source_file) l
    ON s.source_file = l.source_file AND s.loaded_at = l.loaded_at
)"""

# Current rows typed; an unreadable scrape date stays NULL.
TYPED_ROWS = f"""
typed AS (
  SELECT listing_id, {_whole('scrape_id')} AS scrape_id, {_date('scraped_date')} AS scraped_date,
         host_id, {_txt('host_name')} AS host_name, {_date('host_since')} AS host_since,
         {_flag('host_is_superhost')} AS host_is_superhost,
         {_txt('host_neighbourhood')} AS host_neighbourhood,
         {_txt('listing_neighbourhood')} AS listing_neighbourhood,
         {_txt('property_type')} AS property_type, {_txt('room_type')} AS room_type,
         accommodates, {_money('price')} AS price, {_flag('has_availability')} AS has_availability,
         availability_30, number_of_reviews,
         {', '.join(f'{_money(s)} AS {s}' for s in _SCORES)},
         source_file, loaded_at
  FROM cur
)"""

# Clean rows: the scrape date defaulted to today, validity and month added.
CLEAN_ROWS = """
clean AS (
  SELECT listing_id, scrape_id, coalesce(scraped_date, current_date) AS scraped_date, host_id, host_name,
         host_since, host_is_superhost, host_neighbourhood, listing_neighbourhood, property_type, room_type,
         accommodates, price, has_availability, availability_30, number_of_reviews, review_scores_rating,
         review_scores_accuracy, review_scores_cleanliness, review_scores_checkin,
         review_scores_communication, review_scores_value, source_file,
         scraped_date AS valid_from, date_trunc('month', scraped_date)::DATE AS month_start
  FROM typed
)"""

MONTHLY_FACT = """
fact AS (
  SELECT listing_id, date_trunc('month', scraped_date)::DATE AS month_start, host_id, listing_neighbourhood,
         host_neighbourhood, property_type, room_type, has_availability, availability_30, price,
         review_scores_rating, accommodates, (30 - coalesce(availability_30, 0))::INTEGER AS stays_in_month,
         CASE WHEN has_availability THEN TRY_CAST(price * (30 - coalesce(availability_30, 0)) AS DECIMAL(18,2))
              ELSE 0::DECIMAL(18,2) END AS est_revenue
  FROM clean
)"""

# Months after which a snapshot is taken: every month holding a readable scrape date.
SNAPSHOT_MONTHS = """
months AS (
  SELECT DISTINCT date_trunc('month', valid_from)::DATE AS m,
         (date_trunc('month', valid_from) + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS m_end
  FROM clean WHERE valid_from IS NOT NULL
)"""

# Host history by replaying one snapshot per month: a version starts whenever the latest
# date a host was seen advances.
HOST_HISTORY = """
host_seen AS (
  SELECT DISTINCT c.host_id, max(c.valid_from) AS ts
  FROM months m JOIN clean c ON c.valid_from <= m.m_end AND c.host_id IS NOT NULL
  GROUP BY m.m, c.host_id
),
host_attr AS (
  SELECT host_id, valid_from AS ts, host_name, host_since, host_is_superhost,
         row_number() OVER (PARTITION BY host_id, valid_from ORDER BY host_name DESC NULLS LAST,
                            host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST) AS rn
  FROM clean WHERE host_id IS NOT NULL AND valid_from IS NOT NULL
),
snap_host AS (
  SELECT s.host_id, a.host_name, a.host_since, a.host_is_superhost, s.ts AS snapshot_ts, s.ts AS valid_from,
         lead(s.ts) OVER (PARTITION BY s.host_id ORDER BY s.ts) AS valid_to
  FROM host_seen s JOIN host_attr a ON a.host_id = s.host_id AND a.ts = s.ts AND a.rn = 1
)"""

LOCATION_MATCHES = """
sub AS (SELECT DISTINCT "SUBURB_NAME" AS suburb_name, "LGA_NAME" AS lga_name FROM lga_suburbs WHERE "SUBURB_NAME" IS NOT NULL),
code AS (SELECT DISTINCT "LGA_NAME" AS lga_name, "LGA_CODE" AS lga_code FROM lga_codes WHERE "LGA_NAME" IS NOT NULL),
loc_match AS (
  SELECT lower(s.suburb_name) AS k, s.lga_name, s.suburb_name, c.lga_code
  FROM sub s LEFT JOIN code c ON lower(s.lga_name) = lower(c.lga_name)
)"""

LOCATION_HISTORY = """
loc_seen AS (
  SELECT DISTINCT c.host_neighbourhood, max(c.valid_from) AS ts
  FROM months m JOIN clean c ON c.valid_from <= m.m_end AND c.host_neighbourhood IS NOT NULL
  GROUP BY m.m, c.host_neighbourhood
),
loc_best AS (
  SELECT k, lga_name, suburb_name, lga_code FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY lga_name DESC NULLS LAST, suburb_name DESC NULLS LAST,
                                 lga_code DESC NULLS LAST) AS rn FROM loc_match) WHERE rn = 1
),
snap_location AS (
  SELECT s.host_neighbourhood, b.lga_name, b.suburb_name, b.lga_code, s.ts AS snapshot_ts, s.ts AS valid_from,
         lead(s.ts) OVER (PARTITION BY s.host_neighbourhood ORDER BY s.ts) AS valid_to
  FROM loc_seen s LEFT JOIN loc_best b ON lower(s.host_neighbourhood) = b.k
)"""


def _type_history(key: str, name: str) -> str:
    return f"""
{name}_seen AS (
  SELECT DISTINCT c.{key}, max(c.valid_from) AS ts
  FROM months m JOIN clean c ON c.valid_from <= m.m_end AND c.{key} IS NOT NULL
  GROUP BY m.m, c.{key}
),
snap_{name} AS (
  SELECT s.{key},
         (SELECT min(c.valid_from) FROM clean c WHERE c.{key} = s.{key}
            AND c.valid_from <= (date_trunc('month', s.ts) + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE) AS first_seen_ts,
         s.ts AS snapshot_ts, s.ts AS valid_from,
         lead(s.ts) OVER (PARTITION BY s.{key} ORDER BY s.ts) AS valid_to
  FROM {name}_seen s
)"""


PROPERTY_HISTORY = _type_history("property_type", "property")
ROOMTYPE_HISTORY = _type_history("room_type", "roomtype")

GOLD_DIMENSIONS = """
hscd AS (
  SELECT md5(host_id::VARCHAR || '-' || strftime(valid_from, '%Y-%m-%d')) AS host_sk, host_id, host_name, host_since,
         host_is_superhost, valid_from, coalesce(valid_to, DATE '9999-12-31') AS valid_to FROM snap_host
),
lscd AS (
  SELECT md5(host_neighbourhood || '-' || strftime(valid_from, '%Y-%m-%d')) AS location_sk, host_neighbourhood,
         lga_name, lga_code, valid_from, coalesce(valid_to, DATE '9999-12-31') AS valid_to FROM snap_location
),
pscd AS (
  SELECT md5(property_type || '-' || strftime(snapshot_ts, '%Y-%m-%d')) AS property_sk, property_type, first_seen_ts,
         snapshot_ts AS valid_from,
         coalesce(lead(snapshot_ts) OVER (PARTITION BY property_type ORDER BY snapshot_ts), DATE '9999-12-31') AS valid_to
  FROM snap_property
),
rscd AS (
  SELECT md5(room_type || '-' || strftime(snapshot_ts, '%Y-%m-%d')) AS roomtype_sk, room_type, first_seen_ts,
         snapshot_ts AS valid_from,
         coalesce(lead(snapshot_ts) OVER (PARTITION BY room_type ORDER BY snapshot_ts), DATE '9999-12-31') AS valid_to
  FROM snap_roomtype
)"""


def _pick(table: str, sk: str, match: str, latest_prior: bool) -> str:
    prior = "-epoch(v.valid_from)" if latest_prior else "epoch(v.valid_from)"
    return f"""(SELECT v.{sk} FROM {table} v WHERE {match}
      ORDER BY CASE WHEN f.month_start >= v.valid_from AND f.month_start < v.valid_to THEN 0
                    WHEN f.month_start >= v.valid_from THEN 1 ELSE 2 END,
               CASE WHEN f.month_start >= v.valid_from AND f.month_start < v.valid_to THEN epoch(v.valid_from)
                    WHEN f.month_start >= v.valid_from THEN {prior} ELSE epoch(v.valid_from) END,
               v.{sk}
      LIMIT 1)"""


def _fact_scd(latest_prior: bool) -> str:
    return f"""
fnorm AS (
  SELECT listing_id, month_start, host_id, listing_neighbourhood, lower(trim(host_neighbourhood)) AS host_neighbourhood,
         lower(trim(property_type)) AS property_type, lower(trim(room_type)) AS room_type, has_availability,
         availability_30, price, review_scores_rating, stays_in_month, est_revenue, accommodates
  FROM fact
),
fact_scd AS (
  SELECT md5(coalesce(listing_id::VARCHAR, '_null_') || '-' || strftime(month_start, '%Y-%m-%d')) AS listing_month_sk,
         month_start,
         {_pick('hscd', 'host_sk', 'v.host_id = f.host_id', latest_prior)} AS host_sk,
         {_pick('lscd', 'location_sk', 'lower(trim(v.host_neighbourhood)) = f.host_neighbourhood', latest_prior)} AS location_sk,
         {_pick('pscd', 'property_sk', 'lower(trim(v.property_type)) = f.property_type', latest_prior)} AS property_sk,
         {_pick('rscd', 'roomtype_sk', 'lower(trim(v.room_type)) = f.room_type', latest_prior)} AS roomtype_sk,
         host_id, listing_neighbourhood, host_neighbourhood, property_type, room_type, has_availability,
         availability_30, price, review_scores_rating, stays_in_month, est_revenue, accommodates
  FROM fnorm f
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BASE = (CURRENT_ROWS, TYPED_ROWS, CLEAN_ROWS)
_HISTORY = (*_BASE, SNAPSHOT_MONTHS, HOST_HISTORY, LOCATION_MATCHES, LOCATION_HISTORY,
            PROPERTY_HISTORY, ROOMTYPE_HISTORY)
_GOLD = (*_HISTORY, MONTHLY_FACT, GOLD_DIMENSIONS)

LATEST_FILE_LOADS_SQL = _with(CURRENT_ROWS) + " SELECT * FROM cur"

CLEAN_LISTINGS_SQL = _with(*_BASE) + " SELECT * FROM clean"

MONTHLY_FACT_SQL = _with(*_BASE, MONTHLY_FACT) + " SELECT * FROM fact"

HOST_DIMENSION_SQL = _with(*_BASE) + """
SELECT host_id, host_name, host_since, host_is_superhost, max(valid_from) AS snapshot_ts
FROM clean WHERE host_id IS NOT NULL GROUP BY ALL"""

LOCATION_DIMENSION_SQL = _with(*_BASE, LOCATION_MATCHES) + """
SELECT c.host_neighbourhood, m.lga_name, m.suburb_name, m.lga_code, max(c.valid_from) AS snapshot_ts
FROM clean c LEFT JOIN loc_match m ON lower(c.host_neighbourhood) = m.k
WHERE c.host_neighbourhood IS NOT NULL GROUP BY ALL"""

PROPERTY_DIMENSION_SQL = _with(*_BASE) + """
SELECT property_type, min(valid_from) AS first_seen_ts, max(valid_from) AS snapshot_ts
FROM clean WHERE property_type IS NOT NULL GROUP BY ALL"""

ROOMTYPE_DIMENSION_SQL = _with(*_BASE) + """
SELECT room_type, min(valid_from) AS first_seen_ts, max(valid_from) AS snapshot_ts
FROM clean WHERE room_type IS NOT NULL GROUP BY ALL"""

HOST_HISTORY_SQL = _with(*_HISTORY) + " SELECT * FROM snap_host"
LOCATION_HISTORY_SQL = _with(*_HISTORY) + " SELECT * FROM snap_location"
PROPERTY_HISTORY_SQL = _with(*_HISTORY) + " SELECT * FROM snap_property"
ROOMTYPE_HISTORY_SQL = _with(*_HISTORY) + " SELECT * FROM snap_roomtype"

HOST_SCD_SQL = _with(*_GOLD) + " SELECT * FROM hscd"
LOCATION_SCD_SQL = _with(*_GOLD) + " SELECT * FROM lscd"
PROPERTY_SCD_SQL = _with(*_GOLD) + " SELECT * FROM pscd"
ROOMTYPE_SCD_SQL = _with(*_GOLD) + " SELECT * FROM rscd"

FACT_SCD_SQL = _with(*_GOLD, _fact_scd(True)) + " SELECT * FROM fact_scd"
FACT_SCD_OLDEST_PRIOR_SQL = _with(*_GOLD, _fact_scd(False)) + " SELECT * FROM fact_scd"


def _kpis(keys: str, stays_all: bool, whole: str | None) -> str:
    stays = "sum(stays_in_month)" if stays_all else "sum(stays_in_month) FILTER (WHERE has_availability)"
    if whole is None:
        rate = "round(100 * active_listings::DECIMAL(38,10) / total_listings, 2)::DECIMAL(5,2)"
        sup = ("CASE WHEN distinct_hosts > 0 THEN round(100 * super_hosts::DECIMAL(38,10) / distinct_hosts, 2) "
               "END::DECIMAL(5,2)")
    else:
        rate = "((active_listings // total_listings) * 100)::DECIMAL(5,2)"
        if whole == "neighbourhood":
            sup = "CASE WHEN distinct_hosts > 0 THEN (super_rows // distinct_hosts) * 100 END::DECIMAL(22,2)"
        else:
            sup = "CASE WHEN distinct_hosts > 0 THEN super_rows // (distinct_hosts * 100) END::DECIMAL(22,2)"
    return f"""
flagged AS (
  SELECT f.*, h.host_is_superhost FROM fact_scd f LEFT JOIN hscd h ON f.host_sk = h.host_sk
),
agg AS (
  SELECT {keys}, month_start, count(*) AS total_listings,
         count(*) FILTER (WHERE has_availability) AS active_listings,
         min(price) FILTER (WHERE has_availability) AS min_price,
         max(price) FILTER (WHERE has_availability) AS max_price,
         quantile_cont(price::DOUBLE, 0.5) FILTER (WHERE has_availability) AS median_price,
         avg(price::DOUBLE) FILTER (WHERE has_availability) AS avg_price,
         count(DISTINCT host_id) AS distinct_hosts,
         count(DISTINCT host_id) FILTER (WHERE host_is_superhost) AS super_hosts,
         count(*) FILTER (WHERE host_is_superhost) AS super_rows,
         {_round_mean('review_scores_rating', 2, ' FILTER (WHERE has_availability)')}::DECIMAL(5,2) AS avg_review_score,
         {stays}::BIGINT AS total_stays,
         {_round_mean('est_revenue', 2, ' FILTER (WHERE has_availability)')}::DECIMAL(20,2) AS avg_est_revenue_active
  FROM flagged GROUP BY ALL
)
SELECT {keys}, month_start, total_listings, active_listings, {rate} AS active_listings_rate,
       min_price, max_price, median_price, avg_price, distinct_hosts, {sup} AS superhost_rate,
       avg_review_score, total_stays, avg_est_revenue_active,
       CASE WHEN lag(active_listings) OVER w <> 0 THEN round(100 * (active_listings - lag(active_listings) OVER w)::DECIMAL(38,10)
            / lag(active_listings) OVER w, 2) END::DECIMAL(12,2) AS pct_change_active,
       CASE WHEN lag(total_listings - active_listings) OVER w <> 0 THEN round(100 * ((total_listings - active_listings)
            - lag(total_listings - active_listings) OVER w)::DECIMAL(38,10) / lag(total_listings - active_listings) OVER w, 2)
            END::DECIMAL(12,2) AS pct_change_inactive
FROM agg WINDOW w AS (PARTITION BY {keys} ORDER BY month_start)"""


NEIGHBOURHOOD_KPIS_SQL = _with(*_GOLD, _fact_scd(True), _kpis("listing_neighbourhood", False, None)[1:])
NEIGHBOURHOOD_KPIS_WHOLE_RATES_SQL = _with(*_GOLD, _fact_scd(True),
                                           _kpis("listing_neighbourhood", False, "neighbourhood")[1:])
PROPERTY_KPIS_SQL = _with(*_GOLD, _fact_scd(True), _kpis("property_type, room_type, accommodates", True, None)[1:])
PROPERTY_KPIS_WHOLE_RATES_SQL = _with(*_GOLD, _fact_scd(True),
                                      _kpis("property_type, room_type, accommodates", True, "property")[1:])

_HOST_AREA = """
SELECT l.lga_name AS host_neighbourhood_lga, f.month_start, count(DISTINCT f.host_id) AS distinct_hosts,
       """ + _round_mean("f.est_revenue", 2, " FILTER (WHERE f.has_availability)") + """::DECIMAL(20,2)
         AS avg_est_revenue_active,
       CASE WHEN count(DISTINCT f.host_id) > 0 THEN round(sum(f.est_revenue) / count(DISTINCT f.host_id), 2) END::DECIMAL(20,2)
         AS est_revenue_per_host
FROM fact_scd f JOIN lscd l ON {join}
WHERE f.host_neighbourhood IS NOT NULL AND l.lga_name IS NOT NULL
GROUP BY ALL"""

HOST_AREA_KPIS_SQL = _with(*_GOLD, _fact_scd(True)) + _HOST_AREA.format(join="f.location_sk = l.location_sk")
HOST_AREA_KPIS_EVERY_VERSION_SQL = _with(*_GOLD, _fact_scd(True)) + _HOST_AREA.format(
    join="lower(l.host_neighbourhood) = f.host_neighbourhood")


def _kpi_cte(name: str, keys: str, stays_all: bool) -> str:
    body = _kpis(keys, stays_all, None)
    head, final = body.split("\nSELECT ", 1)
    head = (head.replace("flagged AS", f"flagged_{name} AS").replace("FROM flagged", f"FROM flagged_{name}")
            .replace("agg AS", f"agg_{name} AS"))
    final = final.replace("FROM agg WINDOW", f"FROM agg_{name} WINDOW")
    return f"{head.strip()},\n{name} AS (SELECT {final})"


NB_MART = _kpi_cte("nb_mart", "listing_neighbourhood", False)
HOST_MART = "host_mart AS (" + _HOST_AREA.format(join="f.location_sk = l.location_sk") + ")"

# Census figures by code without its L, G, A prefix.
CENSUS = """
g01 AS (SELECT regexp_replace("LGA_CODE_2016", '^[LGA]+', '') AS code, * FROM census_g01),
g02 AS (SELECT regexp_replace("LGA_CODE_2016", '^[LGA]+', '') AS code, * FROM census_g02)"""

WINDOW_START, WINDOW_END = "DATE '2020-05-01'", "DATE '2021-04-30'"


def _top_bottom(rank_nulls: bool) -> str:
    where = "" if rank_nulls else "WHERE avg_rev IS NOT NULL"
    return f"""
areas AS (
  SELECT host_neighbourhood_lga AS lga_name, avg(avg_est_revenue_active::DOUBLE) AS avg_rev,
         {_round_mean('avg_est_revenue_active', 2)}::DECIMAL(20,2) AS avg_rev_r
  FROM host_mart WHERE month_start BETWEEN {WINDOW_START} AND {WINDOW_END} GROUP BY 1
),
ranked AS (
  SELECT *, rank() OVER (ORDER BY avg_rev DESC NULLS FIRST) AS rd, rank() OVER (ORDER BY avg_rev ASC NULLS LAST) AS ra
  FROM areas {where}
),
picked AS (
  SELECT CASE WHEN rd <= 3 THEN 'Top 3' WHEN ra <= 3 THEN 'Bottom 3' END AS performance_group, lga_name, avg_rev_r
  FROM ranked WHERE rd <= 3 OR ra <= 3
)
SELECT p.performance_group, p.lga_name, c.lga_code, p.avg_rev_r AS avg_revenue_per_active,
       round(g02."Median_age_persons", 1)::DECIMAL(10,1) AS median_age,
       round(g01."Age_25_34_yr_P", 1)::DECIMAL(20,1) AS age_25_34,
       round(g02."Average_household_size", 2)::DECIMAL(10,2) AS avg_household_size
FROM picked p LEFT JOIN code c ON lower(c.lga_name) = lower(p.lga_name)
LEFT JOIN g01 ON g01.code = c.lga_code LEFT JOIN g02 ON g02.code = c.lga_code"""


_MARTS = (*_GOLD, _fact_scd(True), NB_MART, HOST_MART)

TOP_BOTTOM_AREAS_SQL = _with(*_MARTS, CENSUS, _top_bottom(False)[1:].split("\nSELECT ")[0]) + \
    "\nSELECT " + _top_bottom(False).split("\nSELECT ", 1)[1]
TOP_BOTTOM_AREAS_NULLS_RANKED_SQL = _with(*_MARTS, CENSUS, _top_bottom(True)[1:].split("\nSELECT ")[0]) + \
    "\nSELECT " + _top_bottom(True).split("\nSELECT ", 1)[1]

_POINTS = """
nb_rev AS (SELECT listing_neighbourhood, avg(avg_est_revenue_active::DOUBLE) AS avg_rev_active FROM nb_mart GROUP BY 1),
points AS (
  SELECT DISTINCT r.listing_neighbourhood, c.lga_code, g02."Median_age_persons"::DECIMAL(18,4) AS median_age, r.avg_rev_active
  FROM nb_rev r
  JOIN (SELECT DISTINCT lower("SUBURB_NAME") AS s, upper("LGA_NAME") AS a FROM lga_suburbs WHERE "SUBURB_NAME" IS NOT NULL) sb
    ON lower(r.listing_neighbourhood) = sb.s
  JOIN (SELECT DISTINCT upper(lga_name) AS a, lga_code FROM code) c ON c.a = sb.a
  JOIN g02 ON g02.code = c.lga_code
  WHERE g02."Median_age_persons" IS NOT NULL AND r.avg_rev_active IS NOT NULL
)"""

AGE_REVENUE_POINTS_SQL = _with(*_MARTS, CENSUS, _POINTS[1:]) + " SELECT * FROM points"
AGE_REVENUE_LINE_SQL = _with(*_MARTS, CENSUS, _POINTS[1:]) + """
SELECT count(*) AS n_points,
       CASE WHEN var_pop(median_age::DOUBLE) > 0 AND var_pop(avg_rev_active) > 0 THEN corr(avg_rev_active, median_age::DOUBLE) END AS correlation,
       CASE WHEN var_pop(median_age::DOUBLE) > 0 THEN regr_slope(avg_rev_active, median_age::DOUBLE) END AS slope,
       CASE WHEN var_pop(median_age::DOUBLE) > 0 THEN regr_intercept(avg_rev_active, median_age::DOUBLE) END AS intercept
FROM points"""

BEST_LISTING_TYPE_SQL = _with(*_MARTS) + f""",
top5 AS (
  SELECT listing_neighbourhood FROM (
    SELECT listing_neighbourhood, avg(avg_est_revenue_active::DOUBLE) AS r FROM nb_mart GROUP BY 1)
  WHERE r IS NOT NULL ORDER BY r DESC, listing_neighbourhood ASC LIMIT 5
),
g AS (
  SELECT upper(f.listing_neighbourhood) AS listing_neighbourhood, f.property_type, f.room_type, f.accommodates,
         avg(f.stays_in_month::DOUBLE) FILTER (WHERE f.has_availability) AS s,
         avg((f.price * f.stays_in_month)::DOUBLE) FILTER (WHERE f.has_availability) AS r,
         (sum(f.stays_in_month) FILTER (WHERE f.has_availability))::HUGEINT AS s_num,
         count(f.stays_in_month) FILTER (WHERE f.has_availability) AS s_den,
         {_round_mean('f.price * f.stays_in_month', 2, ' FILTER (WHERE f.has_availability)')} AS r_round
  FROM fact_scd f
  WHERE f.month_start BETWEEN {WINDOW_START} AND {WINDOW_END}
    AND upper(f.listing_neighbourhood) IN (SELECT upper(listing_neighbourhood) FROM top5)
  GROUP BY ALL
),
rk AS (SELECT *, rank() OVER (PARTITION BY listing_neighbourhood ORDER BY s DESC NULLS LAST, r DESC NULLS LAST) AS k
       FROM g WHERE s IS NOT NULL)
SELECT listing_neighbourhood, property_type, room_type, accommodates,
       (sign(s_num) * ((2 * abs(s_num) * 100 + s_den) // (2 * s_den)) / 100)::DECIMAL(10,2) AS avg_stays_active,
       r_round::DECIMAL(20,2) AS avg_revenue_active
FROM rk WHERE k = 1"""

MULTI_LISTING_HOSTS_SQL = _with(*_BASE, MONTHLY_FACT) + """
SELECT host_id, count(DISTINCT listing_id) AS n_listings, count(DISTINCT upper(listing_neighbourhood)) AS n_lgas
FROM fact WHERE host_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT listing_id) >= 2"""

HOST_CONCENTRATION_SQL = "WITH m AS (" + MULTI_LISTING_HOSTS_SQL + """)
SELECT count(*) FILTER (WHERE n_lgas = 1) AS hosts_single_lga, count(*) FILTER (WHERE n_lgas <> 1) AS hosts_multiple_lga FROM m"""

SINGLE_LISTING_HOSTS_SQL = _with(*_BASE, MONTHLY_FACT) + f"""
SELECT count(*) AS single_listing_hosts FROM (
  SELECT host_id FROM fact WHERE month_start BETWEEN {WINDOW_START} AND {WINDOW_END} AND host_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT listing_id) = 1)"""


def _mortgage(per_area: bool) -> str:
    if per_area:
        hosts = "p.n = 1"
    else:
        hosts = f"""p.host_id IN (SELECT host_id FROM fact WHERE month_start BETWEEN {WINDOW_START} AND {WINDOW_END}
                   AND host_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT listing_id) = 1)"""
    return _with(*_BASE, MONTHLY_FACT, LOCATION_MATCHES, CENSUS) + f""",
p AS (
  SELECT host_id, upper(listing_neighbourhood) AS area, sum(est_revenue) AS rev, count(DISTINCT listing_id) AS n
  FROM fact WHERE month_start BETWEEN {WINDOW_START} AND {WINDOW_END} AND host_id IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT p.host_id, p.area, p.rev, 12 * g02."Median_mortgage_repay_monthly" AS annual
  FROM p JOIN (SELECT DISTINCT upper(lga_name) AS a, lga_code FROM code) c ON c.a = p.area
  JOIN g02 ON g02.code = c.lga_code
  WHERE {hosts} AND g02."Median_mortgage_repay_monthly" IS NOT NULL
)
SELECT area AS lga_name, count(DISTINCT host_id) AS total_hosts,
       count(DISTINCT host_id) FILTER (WHERE rev >= annual) AS hosts_covering_mortgage,
       round(100 * (count(DISTINCT host_id) FILTER (WHERE rev >= annual))::DECIMAL(38,10) / count(DISTINCT host_id), 2)::DECIMAL(5,2)
         AS pct_hosts_covering,
       {_round_mean('rev', 0)}::DECIMAL(20,0) AS avg_host_revenue,
       round(avg(annual))::DECIMAL(20,0) AS avg_annual_mortgage
FROM j GROUP BY 1"""


MORTGAGE_COVERAGE_SQL = _mortgage(False)
MORTGAGE_COVERAGE_PER_AREA_SQL = _mortgage(True)

CENSUS_PROFILE_SQL = _with(CENSUS[1:]) + """,
lk AS (SELECT DISTINCT "LGA_CODE" AS lga_code, "LGA_NAME" AS lga_name FROM lga_codes)
SELECT lk.lga_code, lk.lga_name, g01."Tot_P_P"::DECIMAL(18,4) AS total_persons,
       g01."Age_25_34_yr_P"::DECIMAL(18,4) AS age_25_34, g02."Median_age_persons"::DECIMAL(18,4) AS median_age,
       g02."Average_household_size"::DECIMAL(18,4) AS avg_household_size,
       g02."Median_mortgage_repay_monthly"::DECIMAL(18,4) AS median_mortgage_monthly
FROM lk LEFT JOIN g01 ON g01.code = lk.lga_code LEFT JOIN g02 ON g02.code = lk.lga_code"""


DISTINCT_ROWS_SQL = _with(CURRENT_ROWS) + " SELECT *, count(*) AS copies FROM cur GROUP BY ALL"

FILE_LOAD_HISTORY_SQL = """
WITH l AS (SELECT source_file, loaded_at, count(*) AS n FROM listing_scrapes GROUP BY ALL)
SELECT source_file, count(*) AS n_loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min(n, loaded_at) AS rows_first_load, arg_max(n, loaded_at) AS rows_last_load
FROM l GROUP BY 1"""

_TEXT_RAW = {"scrape_id", "scraped_date", "host_name", "host_since", "host_is_superhost", "host_neighbourhood",
             "listing_neighbourhood", "property_type", "room_type", "has_availability"}
_DOUBLE_RAW = {"price", *_SCORES}
_LISTING = ["listing_id", "scrape_id", "scraped_date", "host_id", "host_name", "host_since", "host_is_superhost",
            "host_neighbourhood", "listing_neighbourhood", "property_type", "room_type", "accommodates", "price",
            "has_availability", "availability_30", "number_of_reviews", *_SCORES]


def _missing(c: str) -> str:
    if c in _TEXT_RAW:
        return f"({c} IS NULL OR trim({c}) = '' OR {c} IN ('NaN','NaT','NA','N/A'))"
    if c in _DOUBLE_RAW:
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


MISSING_PROFILE_SQL = _with(CURRENT_ROWS) + " " + " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {_missing(c)}) AS missing_count "
    f"FROM cur GROUP BY 1" for c in _LISTING)

DATE_QUARANTINE_SQL = _with(CURRENT_ROWS) + " " + " UNION ALL ".join(
    f"SELECT source_file, listing_id, '{c}' AS column_name, {c} AS raw_value FROM cur "
    f"WHERE NOT {_missing(c)} AND {_date(c)} IS NULL" for c in ("scraped_date", "host_since"))

BRONZE_LISTINGS_SQL = _with(CURRENT_ROWS, TYPED_ROWS) + """
SELECT md5(coalesce(listing_id::VARCHAR, '_null_') || '-' || coalesce(strftime(scraped_date, '%Y-%m-%d'), '_null_'))
         AS listing_sk, * FROM typed"""

LANDING_PERIODS_SQL = """
WITH f AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landing_files
  WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[0-9]{2}_[0-9]{4}\\.[cC][sS][vV]$')
    AND NOT list_contains(list_transform(string_split(path, '/'), lambda x: lower(x)), 'archive')
), p AS (
  SELECT path, file_name, substr(file_name, 4, 4)::INT AS period_year, substr(file_name, 1, 2)::INT AS period_month FROM f
)
SELECT path, file_name, period_year, period_month, make_date(period_year, period_month, 1) AS period_start,
       row_number() OVER (ORDER BY period_year, period_month, path)::INT AS load_order
FROM p WHERE period_month BETWEEN 1 AND 12"""

SILVER_CHECKS_SQL = _with(*_BASE, LOCATION_MATCHES) + """,
dh AS (SELECT host_id, host_name, host_since, host_is_superhost FROM clean WHERE host_id IS NOT NULL GROUP BY ALL),
dl AS (SELECT c.host_neighbourhood FROM clean c LEFT JOIN loc_match m ON lower(c.host_neighbourhood) = m.k
       WHERE c.host_neighbourhood IS NOT NULL GROUP BY c.host_neighbourhood, m.lga_name, m.suburb_name, m.lga_code)
SELECT * FROM (
  SELECT 'listings_clean' AS model, 'listing_id' AS column_name, 'not_null' AS "check",
         count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM clean
  UNION ALL SELECT 'dim_hosts', 'host_id', 'not_null', count(*) FILTER (WHERE host_id IS NULL) FROM dh
  UNION ALL SELECT 'dim_hosts', 'host_id', 'unique', (SELECT count(*) FROM (SELECT host_id FROM dh GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_location', 'host_neighbourhood', 'not_null', count(*) FILTER (WHERE host_neighbourhood IS NULL) FROM dl
  UNION ALL SELECT 'dim_property', 'property_type', 'not_null', 0
  UNION ALL SELECT 'dim_roomtype', 'room_type', 'not_null', 0
) x, LATERAL (SELECT x.failures = 0 AS passed)"""

GRAIN_VIOLATIONS_SQL = _with(*_BASE) + """
SELECT listing_id, date_trunc('month', scraped_date)::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT scraped_date) AS n_scrape_dates
FROM clean WHERE listing_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

HOST_CONFLICTS_SQL = _with(*_BASE) + """,
dh AS (SELECT host_id, host_name, host_since, host_is_superhost, max(valid_from) AS snapshot_ts
       FROM clean WHERE host_id IS NOT NULL GROUP BY ALL)
SELECT host_id, count(*) AS n_rows, count(DISTINCT host_name) AS n_names, count(DISTINCT host_since) AS n_since,
       count(DISTINCT host_is_superhost) AS n_flags, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM dh GROUP BY 1 HAVING count(*) > 1"""

UNMAPPED_SQL = _with(*_BASE) + """
SELECT 'host_neighbourhood' AS kind, host_neighbourhood AS value, count(*) AS n_rows FROM clean
WHERE host_neighbourhood IS NOT NULL
  AND lower(host_neighbourhood) NOT IN (SELECT lower("SUBURB_NAME") FROM lga_suburbs WHERE "SUBURB_NAME" IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'listing_neighbourhood', listing_neighbourhood, count(*) FROM clean
WHERE listing_neighbourhood IS NOT NULL
  AND lower(listing_neighbourhood) NOT IN (SELECT lower("LGA_NAME") FROM lga_codes WHERE "LGA_NAME" IS NOT NULL)
GROUP BY 2"""

AMBIGUOUS_SUBURBS_SQL = """
SELECT suburb_name, count(*) AS n_lgas, list_sort(list(lga_name)) AS lga_names FROM (
  SELECT DISTINCT upper("SUBURB_NAME") AS suburb_name, upper("LGA_NAME") AS lga_name FROM lga_suburbs
  WHERE "SUBURB_NAME" IS NOT NULL AND "LGA_NAME" IS NOT NULL)
GROUP BY 1 HAVING count(*) > 1"""


def _integrity(name: str, table: str, key: str) -> str:
    return f"""SELECT '{name}' AS history, (SELECT count(*) FROM {table}) AS versions,
  (SELECT count(DISTINCT {key}) FROM {table}) AS "keys",
  (SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) FILTER (WHERE valid_to IS NULL) <> 1)) AS bad_open,
  (SELECT count(*) FROM {table} a JOIN {table} b ON a.{key} = b.{key} AND a.valid_from < b.valid_from
     AND b.valid_from < coalesce(a.valid_to, DATE '9999-12-31')
     AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)) AS "overlaps"
"""


HISTORY_INTEGRITY_SQL = _with(*_HISTORY) + \
    ' SELECT history, versions, "keys", bad_open, "overlaps", (bad_open = 0 AND "overlaps" = 0) AS passed FROM (' + \
    " UNION ALL ".join([_integrity("host", "snap_host", "host_id"),
                        _integrity("location", "snap_location", "host_neighbourhood"),
                        _integrity("property", "snap_property", "property_type"),
                        _integrity("roomtype", "snap_roomtype", "room_type")]) + ") t"

SUPERHOST_TRANSITIONS_SQL = _with(*_HISTORY) + """
SELECT host_id, valid_from AS changed_on, prev AS from_flag, host_is_superhost AS to_flag FROM (
  SELECT host_id, valid_from, host_is_superhost,
         lag(host_is_superhost) OVER (PARTITION BY host_id ORDER BY valid_from) AS prev
  FROM snap_host WHERE host_is_superhost IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> host_is_superhost"""


_FACT = (*_BASE, MONTHLY_FACT)

OCCUPANCY_SQL = _with(*_FACT) + """
SELECT listing_neighbourhood, month_start, count(*) FILTER (WHERE has_availability) AS active_rows,
       (sum(stays_in_month) FILTER (WHERE has_availability))::BIGINT AS booked_nights,
       CASE WHEN count(*) FILTER (WHERE has_availability) > 0
            THEN (sum(stays_in_month) FILTER (WHERE has_availability)) / (30.0 * count(*) FILTER (WHERE has_availability)) END
         AS occupancy_rate
FROM fact GROUP BY ALL"""

PRICE_CHANGES_SQL = _with(*_BASE) + """,
m AS (
  SELECT listing_id, date_trunc('month', scraped_date)::DATE AS month_start,
         arg_max(price, (scraped_date, price)) AS price
  FROM clean WHERE listing_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
),
l AS (SELECT *, lag(month_start) OVER w AS prev_month_start, lag(price) OVER w AS prev_price
      FROM m WINDOW w AS (PARTITION BY listing_id ORDER BY month_start))
SELECT listing_id, month_start, prev_month_start, prev_price, price,
       CASE WHEN prev_price <> 0 THEN round(100 * (price - prev_price)::DECIMAL(38,10) / prev_price, 2) END::DECIMAL(12,2)
         AS pct_change
FROM l WHERE prev_price IS NOT NULL AND price <> prev_price"""

CHURN_SQL = _with(*_FACT) + """,
span AS (SELECT listing_id, min(month_start) AS f, max(month_start) AS l FROM fact WHERE listing_id IS NOT NULL GROUP BY 1),
seen AS (SELECT DISTINCT listing_id, listing_neighbourhood, month_start FROM fact WHERE listing_id IS NOT NULL)
SELECT s.listing_neighbourhood, s.month_start, count(*) AS listings,
       count(*) FILTER (WHERE s.month_start = p.f) AS new_listings, count(*) FILTER (WHERE s.month_start = p.l) AS last_listings
FROM seen s JOIN span p USING (listing_id) GROUP BY ALL"""

HOST_PORTFOLIO_SQL = _with(*_FACT) + """
SELECT host_id, month_start, count(DISTINCT listing_id) AS n_listings,
       count(DISTINCT listing_id) FILTER (WHERE has_availability) AS n_active,
       count(DISTINCT upper(listing_neighbourhood)) AS n_areas, sum(est_revenue)::DECIMAL(28,2) AS revenue
FROM fact WHERE host_id IS NOT NULL GROUP BY ALL"""

REVENUE_PER_RESIDENT_SQL = _with(*_FACT, LOCATION_MATCHES, CENSUS) + f""",
a AS (
  SELECT upper(listing_neighbourhood) AS lga_name, count(DISTINCT listing_id) AS listings,
         sum(est_revenue)::DECIMAL(28,2) AS revenue
  FROM fact WHERE month_start BETWEEN {WINDOW_START} AND {WINDOW_END} GROUP BY 1
)
SELECT a.lga_name, c.lga_code, a.listings, a.revenue, g01."Tot_P_P"::BIGINT AS residents,
       CASE WHEN g01."Tot_P_P" <> 0 THEN a.revenue::DOUBLE / g01."Tot_P_P" END AS revenue_per_resident
FROM a JOIN (SELECT DISTINCT upper(lga_name) AS u, lga_code FROM code) c ON c.u = a.lga_name
LEFT JOIN g01 ON g01.code = c.lga_code"""

TENURE_COHORTS_SQL = _with(*_BASE) + """,
r AS (SELECT host_id, has_availability, price, year(host_since)::INT AS cohort_year,
             date_trunc('month', scraped_date)::DATE AS month_start,
             CASE WHEN has_availability THEN TRY_CAST(price * (30 - coalesce(availability_30, 0)) AS DECIMAL(18,2))
                  ELSE 0 END AS rev
      FROM clean)
SELECT cohort_year, month_start, count(DISTINCT host_id) AS hosts, count(*) FILTER (WHERE has_availability) AS active_rows,
       """ + _round_mean("rev", 2, " FILTER (WHERE has_availability AND price IS NOT NULL)") + """::DECIMAL(20,2)
         AS avg_revenue_active
FROM r GROUP BY ALL"""

ROOM_MIX_SQL = _with(*_GOLD, _fact_scd(True)) + """
SELECT area, month_start, room_type, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY area, month_start) AS share FROM (
  SELECT upper(listing_neighbourhood) AS area, month_start, room_type, count(*) AS n_rows FROM fact_scd GROUP BY ALL)"""

REVIEW_SUBSCORES_SQL = _with(*_BASE) + f"""
SELECT lower(trim(property_type)) AS property_type, count(*) AS n_rows,
       {_round_mean('review_scores_rating', 2)}::DECIMAL(5,2) AS avg_rating,
       {_round_mean('review_scores_accuracy', 2)}::DECIMAL(5,2) AS avg_accuracy,
       {_round_mean('review_scores_cleanliness', 2)}::DECIMAL(5,2) AS avg_cleanliness,
       {_round_mean('review_scores_checkin', 2)}::DECIMAL(5,2) AS avg_checkin,
       {_round_mean('review_scores_communication', 2)}::DECIMAL(5,2) AS avg_communication,
       {_round_mean('review_scores_value', 2)}::DECIMAL(5,2) AS avg_value
FROM clean WHERE has_availability
  AND date_trunc('month', scraped_date)::DATE BETWEEN {WINDOW_START} AND {WINDOW_END}
GROUP BY 1"""

TOP_HOSTS_SQL = _with(*_FACT) + f"""
SELECT row_number() OVER (ORDER BY revenue DESC, host_id ASC)::INT AS position, host_id, revenue, n_listings FROM (
  SELECT host_id, sum(est_revenue)::DECIMAL(28,2) AS revenue, count(DISTINCT listing_id) AS n_listings
  FROM fact WHERE month_start BETWEEN {WINDOW_START} AND {WINDOW_END} AND host_id IS NOT NULL
  GROUP BY 1 HAVING sum(est_revenue) IS NOT NULL)
ORDER BY revenue DESC, host_id ASC LIMIT 10"""

TRAILING_REVENUE_SQL = _with(*_FACT) + """,
m AS (SELECT upper(listing_neighbourhood) AS area, month_start, sum(est_revenue)::DECIMAL(28,2) AS revenue_month
      FROM fact GROUP BY ALL)
SELECT a.area, a.month_start, a.revenue_month, sum(b.revenue_month)::DECIMAL(28,2) AS revenue_12m, count(*)::INT AS months_12m
FROM m a JOIN m b ON a.area IS NOT DISTINCT FROM b.area
  AND b.month_start BETWEEN a.month_start - INTERVAL 11 MONTH AND a.month_start
GROUP BY 1, 2, 3"""

STREAM_KPIS_SQL = _with(*_FACT) + """
SELECT listing_neighbourhood, month_start, count(*) AS total_listings,
       count(*) FILTER (WHERE has_availability) AS active_listings,
       coalesce(sum(stays_in_month) FILTER (WHERE has_availability), 0)::BIGINT AS total_stays,
       sum(est_revenue)::DECIMAL(28,2) AS revenue
FROM fact GROUP BY ALL"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM listing_scrapes"

LATE_ROWS_SQL = f"""
WITH p AS (
  SELECT source_file, loaded_at, {_date('scraped_date')} AS d,
         regexp_extract(source_file, '([0-9]{{2}})_([0-9]{{4}})\\.[cC][sS][vV]$', 1) AS m,
         regexp_extract(source_file, '([0-9]{{2}})_([0-9]{{4}})\\.[cC][sS][vV]$', 2) AS y
  FROM listing_scrapes
)
SELECT source_file, loaded_at, count(*) AS n_rows,
       count(*) FILTER (WHERE d < CASE WHEN m <> '' THEN make_date(y::INT, m::INT, 1) END) AS late_rows,
       count(*) FILTER (WHERE d IS NULL) AS unparsed_rows
FROM p GROUP BY ALL"""

_EXPECTED = ", ".join(f"'{c}'" for c in _LISTING)

HEADER_MAPPING_SQL = "WITH periods AS (" + LANDING_PERIODS_SQL + "),\n" + f"""h AS (
  SELECT lf.path, unnest(string_split(lf.header, ',')) AS raw_header,
         generate_subscripts(string_split(lf.header, ','), 1) AS position
  FROM landing_files lf JOIN periods USING (path)
),
hn AS (SELECT *, lower(trim(raw_header)) AS norm FROM h),
files AS (SELECT DISTINCT path FROM periods),
cols AS (SELECT unnest([{_EXPECTED}]) AS column_name),
direct AS (SELECT path, norm, min(position) AS position FROM hn GROUP BY 1, 2),
has_canon AS (SELECT path, bool_or(norm = 'listing_neighbourhood') AS c FROM hn GROUP BY 1),
dropped AS (
  SELECT hn.path, count(*) FILTER (WHERE NOT (norm IN ({_EXPECTED}) OR (norm = 'neighbourhood_cleansed' AND NOT hc.c)))::INT AS n
  FROM hn JOIN has_canon hc USING (path) GROUP BY 1
),
m AS (
  SELECT f.path, c.column_name,
         coalesce(d.position, CASE WHEN c.column_name = 'listing_neighbourhood' THEN a.position END) AS position,
         CASE WHEN d.position IS NOT NULL THEN 'matched'
              WHEN c.column_name = 'listing_neighbourhood' AND a.position IS NOT NULL THEN 'renamed'
              ELSE 'missing' END AS status
  FROM files f CROSS JOIN cols c
  LEFT JOIN direct d ON d.path = f.path AND d.norm = c.column_name
  LEFT JOIN direct a ON a.path = f.path AND a.norm = 'neighbourhood_cleansed'
)
SELECT m.path, m.column_name, hn.raw_header AS source_header, m.position::INT AS position, m.status,
       coalesce(dr.n, 0) AS n_dropped
FROM m LEFT JOIN hn ON hn.path = m.path AND hn.position = m.position
LEFT JOIN dropped dr ON dr.path = m.path"""

LISTING_SURVIVAL_SQL = _with(*_FACT) + """,
l AS (SELECT listing_id, min(month_start) AS cohort_month FROM fact WHERE listing_id IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT listing_id, month_start FROM fact WHERE listing_id IS NOT NULL)
SELECT l.cohort_month, count(*) AS listings,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p WHERE p.listing_id = l.listing_id
                                      AND p.month_start = l.cohort_month + INTERVAL 3 MONTH)) AS retained_3m,
       retained_3m / count(*) AS share_3m,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p WHERE p.listing_id = l.listing_id
                                      AND p.month_start = l.cohort_month + INTERVAL 6 MONTH)) AS retained_6m,
       retained_6m / count(*) AS share_6m,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p WHERE p.listing_id = l.listing_id
                                      AND p.month_start = l.cohort_month + INTERVAL 12 MONTH)) AS retained_12m,
       retained_12m / count(*) AS share_12m
FROM l GROUP BY 1"""


PRICE_BENCHMARK_SQL = _with(*_BASE) + """,
  one AS (
    SELECT listing_id, date_trunc('month', scraped_date)::DATE AS month_start, price,
           lower(trim(listing_neighbourhood, ' ')) AS area, lower(trim(room_type, ' ')) AS room, accommodates
    FROM clean WHERE has_availability AND listing_id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id, date_trunc('month', scraped_date)
      ORDER BY scraped_date DESC, price DESC, lower(trim(listing_neighbourhood, ' ')) DESC NULLS LAST,
               lower(trim(room_type, ' ')) DESC NULLS LAST, accommodates DESC NULLS LAST) = 1
  ),
  others AS (
    SELECT a.listing_id, a.month_start, a.price, list_sort(list(b.price) FILTER (b.price IS NOT NULL)) AS p
    FROM one a LEFT JOIN one b ON a.month_start = b.month_start AND a.area IS NOT DISTINCT FROM b.area AND a.room IS NOT DISTINCT FROM b.room
      AND a.accommodates IS NOT DISTINCT FROM b.accommodates AND a.listing_id <> b.listing_id
    GROUP BY ALL
  ),
  medians AS (SELECT *, len(p) AS n, ((p[(len(p) + 1) // 2] + p[len(p) // 2 + 1]) * 5)::DECIMAL(20,0) AS tenths FROM (
    SELECT * REPLACE (list_transform(p, lambda x: (x * 100)::DECIMAL(20,0)) AS p) FROM others))
SELECT listing_id, month_start, price, coalesce(n, 0) AS comparable, (tenths / 1000)::DECIMAL(20,3) AS median_price,
       CASE WHEN tenths <> 0 THEN round(100 * (price::DOUBLE * 1000 - tenths) / tenths, 2)::DECIMAL(20,2) END AS gap_pct
FROM medians"""

PRICE_OUTLIERS_SQL = _with(*_FACT) + """,
  typical AS (
    SELECT listing_id, median(price::DOUBLE)::DECIMAL(20,3) AS typical_price
    FROM (SELECT DISTINCT listing_id, month_start, price FROM fact WHERE price > 0 AND listing_id IS NOT NULL)
    GROUP BY listing_id HAVING count(*) >= 3
  )
SELECT f.listing_id, month_start, host_id, price, typical_price, est_revenue
FROM fact f LEFT JOIN typical t ON f.listing_id = t.listing_id
WHERE f.listing_id IS NOT NULL AND (price <= 0 OR price >= 10 * typical_price OR price * 10 <= typical_price)"""

SUPERHOST_EFFECT_SQL = "WITH t AS (" + SUPERHOST_TRANSITIONS_SQL + "), f AS (" + MONTHLY_FACT_SQL + """),
  x AS (SELECT host_id, month_start, stays_in_month - avg(stays_in_month) OVER (PARTITION BY month_start) AS excess FROM f WHERE has_availability),
  each_change AS (
    SELECT from_flag, to_flag,
           (SELECT avg(excess) FROM x WHERE x.host_id = t.host_id AND date_diff('month', x.month_start, date_trunc('month', t.changed_on)) BETWEEN 1 AND 3) AS b,
           (SELECT avg(excess) FROM x WHERE x.host_id = t.host_id AND date_diff('month', date_trunc('month', t.changed_on), x.month_start) BETWEEN 1 AND 3) AS a
    FROM t
  )
SELECT from_flag, to_flag, count(*) AS transitions, avg(b) AS avg_before, avg(a) AS avg_after, avg(a - b) AS avg_change,
       stddev_samp(a - b) / sqrt(count(*)) AS se_change
FROM each_change WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL"""

_PUBLISHED_FACT = MONTHLY_FACT_SQL.replace("listing_scrapes", "(SELECT * FROM listing_scrapes WHERE loaded_at <= TIMESTAMP '2021-01-31 00:00:00')")

RESTATED_MONTHS_SQL = f"""
WITH p AS (SELECT listing_neighbourhood AS k, month_start AS m, count(*) AS n, sum(est_revenue) AS r FROM ({_PUBLISHED_FACT}) GROUP BY ALL),
  c AS (SELECT listing_neighbourhood AS k, month_start AS m, count(*) AS n, sum(est_revenue) AS r FROM ({MONTHLY_FACT_SQL}) GROUP BY ALL)
SELECT CASE WHEN c.n IS NULL THEN p.k ELSE c.k END AS listing_neighbourhood, coalesce(p.m, c.m) AS month_start,
       CASE WHEN p.n IS NULL THEN 'new' WHEN c.n IS NULL THEN 'removed' ELSE 'revised' END AS change,
       p.n AS published_rows, c.n AS current_rows, p.r AS published_revenue, c.r AS current_revenue
FROM p FULL JOIN c ON p.k IS NOT DISTINCT FROM c.k AND p.m = c.m
WHERE p.n IS DISTINCT FROM c.n OR p.r IS DISTINCT FROM c.r"""


_STORED_HOSTS, _REPAIRED_HOSTS = (
    _with(CURRENT_ROWS.replace("listing_scrapes", f"(SELECT * FROM listing_scrapes WHERE loaded_at <= TIMESTAMP '{until}')"),
          TYPED_ROWS, CLEAN_ROWS.replace("FROM typed", "FROM typed WHERE scraped_date <= DATE '2020-12-31'"), SNAPSHOT_MONTHS, HOST_HISTORY)
    + " SELECT * FROM snap_host" for until in ("2021-01-31 00:00:00", "9999-01-01 00:00:00"))

REPAIRED_HOSTS_SQL = f"""
SELECT coalesce(o.host_id, n.host_id) AS host_id, coalesce(o.valid_from, n.valid_from) AS valid_from,
       CASE WHEN o.host_id IS NULL THEN 'added' WHEN n.host_id IS NULL THEN 'removed' ELSE 'revised' END AS change,
       o.host_name AS old_host_name, n.host_name AS new_host_name, o.host_since AS old_host_since, n.host_since AS new_host_since,
       o.host_is_superhost AS old_host_is_superhost, n.host_is_superhost AS new_host_is_superhost,
       o.valid_to AS old_valid_to, n.valid_to AS new_valid_to
FROM ({_STORED_HOSTS}) o FULL JOIN ({_REPAIRED_HOSTS}) n ON o.host_id = n.host_id AND o.valid_from = n.valid_from
WHERE o.host_id IS NULL OR n.host_id IS NULL OR o.host_name IS DISTINCT FROM n.host_name OR o.host_since IS DISTINCT FROM n.host_since
   OR o.host_is_superhost IS DISTINCT FROM n.host_is_superhost OR o.valid_to IS DISTINCT FROM n.valid_to"""


# Loads of each feed in order, each judged against the last one released before it.
FILE_RELEASE_SQL = f"""
WITH RECURSIVE loads AS (
  SELECT regexp_extract(source_file, '^(.*)/', 1) AS feed, source_file, loaded_at, count(*) AS n_rows,
         list_filter([{", ".join(f"CASE WHEN bool_or(NOT ({_missing(c)})) THEN '{c}' END" for c in _LISTING)}], lambda x: x IS NOT NULL) AS filled,
         row_number() OVER (PARTITION BY regexp_extract(source_file, '^(.*)/', 1) ORDER BY loaded_at, source_file) AS i
  FROM listing_scrapes GROUP BY source_file, loaded_at
),
judged AS (
  SELECT *, NULL::BIGINT AS baseline_rows, '' AS lost_columns, true AS released, n_rows AS next_rows, filled AS next_filled FROM loads WHERE i = 1
  UNION ALL
  SELECT v.* EXCLUDE (old_filled), CASE WHEN released THEN n_rows ELSE baseline_rows END, CASE WHEN released THEN filled ELSE old_filled END
  FROM (SELECT *, lost_columns = '' AND 2 * n_rows >= baseline_rows AS released
        FROM (SELECT l.*, j.next_filled AS old_filled, j.next_rows AS baseline_rows,
                     coalesce(array_to_string(list_filter(j.next_filled, lambda x: NOT list_contains(l.filled, x)), ','), '') AS lost_columns
              FROM judged j JOIN loads l ON l.feed = j.feed AND l.i = j.i + 1)) v
)
SELECT source_file, loaded_at, n_rows, baseline_rows, lost_columns, released FROM judged"""
