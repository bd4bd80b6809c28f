"""DuckDB reference SQL for cross-checking the feed queries."""

from platewatch.plans.sql_fragments import (
    VIOLATION_COUNT_COLUMNS,
    TIEBREAK_KEYS,
    WHITESPACE_PATTERN,
    case_by_violation_code,
    parse_decimal,
    normalize,
    or_default,
    ranked_top_n,
    strip,
    severity_tier,
    title_case,
    parse_integer,
)

_DBA_NAME_EXPR = f"""left({or_default(normalize("dba_name"), "'UNKNOWN'")}, 255)"""
NAME_COLUMNS = f"""
    {_DBA_NAME_EXPR} AS dba_name,
    left({or_default(normalize("aka_name"), _DBA_NAME_EXPR)}, 255) AS aka_name,
    left({or_default(normalize("facility_type"), "'UNKNOWN'")}, 150) AS facility_name,
    left({or_default(normalize("address"), "'UNKNOWN ADDRESS'")}, 255) AS street_address"""

_NORMALIZED_TYPE = normalize("inspection_type")
INSPECTION_TYPE = f"""CASE
    WHEN {_NORMALIZED_TYPE} LIKE '%CANVASS%' THEN if({_NORMALIZED_TYPE} LIKE '%RE-INSPECTION%', 'Canvass Re-Inspection', 'Routine Canvass')
    WHEN {_NORMALIZED_TYPE} LIKE '%COMPLAINT%' THEN if({_NORMALIZED_TYPE} LIKE '%RE-INSPECTION%', 'Complaint Re-Inspection', 'Complaint')
    WHEN {_NORMALIZED_TYPE} LIKE '%LICENSE%' THEN 'License Initial / Renewal'
    WHEN regexp_matches({_NORMALIZED_TYPE}, 'FOOD POISONING|SUSPECT') THEN 'Suspected Food Poisoning'
    ELSE 'Other Administrative' END"""

RISK_LEVEL = """CASE
    WHEN regexp_matches(upper(risk), '1|HIGH') THEN 'High'
    WHEN regexp_matches(upper(risk), '2|MEDIUM') THEN 'Medium'
    WHEN regexp_matches(upper(risk), '3|LOW') THEN 'Low'
    ELSE 'Unassigned' END"""

FACILITY_CATEGORY = """CASE
    WHEN regexp_matches(facility_name, 'RESTAURANT') THEN 'Restaurant'
    WHEN regexp_matches(facility_name, 'GROCERY|SUPERMARKET') THEN 'Grocery Store'
    WHEN regexp_matches(facility_name, 'SCHOOL|DAYCARE|CHILD|HEAD START') THEN 'School / Daycare'
    WHEN regexp_matches(facility_name, 'BAKERY') THEN 'Bakery'
    WHEN regexp_matches(facility_name, 'MOBILE|FOOD TRUCK|CART') THEN 'Mobile Food Vendor'
    WHEN regexp_matches(facility_name, 'LIQUOR|TAVERN|BAR|LOUNGE|PUB|BREW') THEN 'Bar / Tavern'
    WHEN regexp_matches(facility_name, 'WHOLESALE|DISTRIBUTOR|COMMISSARY') THEN 'Wholesale / Distribution'
    WHEN regexp_matches(facility_name, 'HOSPITAL|NURSING|HEALTH|LONG TERM') THEN 'Healthcare Facility'
    WHEN regexp_matches(facility_name, 'SPECIAL EVENT|POPUP') THEN 'Pop-up / Special Event'
    ELSE 'Other / General Food Service' END"""

_IN_CITY_BOUNDS = "north BETWEEN 41.60 AND 42.10 AND east BETWEEN -87.95 AND -87.50"
CITY_COORDINATES = f"""
    CASE WHEN {_IN_CITY_BOUNDS} THEN round(north, 6) END::DECIMAL(9, 6) AS latitude,
    CASE WHEN {_IN_CITY_BOUNDS} THEN round(east, 6) END::DECIMAL(9, 6) AS longitude"""

DATE_KEY = "strftime(inspection_date, '%Y%m%d')::BIGINT"

_TYPED_FEED = f"""
SELECT * REPLACE (
    {parse_integer("inspection_id")} AS inspection_id,
    CASE WHEN coalesce(inspection_date, '') = '' THEN DATE '2000-01-01'
         WHEN regexp_full_match(left(inspection_date, 10), '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')
              AND inspection_date NOT LIKE '0000%'
         THEN try_cast(left(inspection_date, 10) AS DATE) END AS inspection_date)
FROM inspection_feed
"""


def accepted(dedup_keys: str = "inspection_id") -> str:
    """Return SQL that selects the latest valid record per ``dedup_keys``."""
    return f"""
SELECT * FROM ({_TYPED_FEED}) WHERE inspection_id IS NOT NULL AND inspection_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {dedup_keys} ORDER BY inspection_date DESC, record_no DESC) = 1
"""


SCREEN_FEED_RECORDS = f"""
SELECT record_no, inspection_id, inspection_date,
    CASE WHEN inspection_id IS NULL THEN 'bad_id'
         WHEN inspection_date IS NULL THEN 'bad_date'
         WHEN record_no IN (SELECT record_no FROM ({accepted()})) THEN 'accepted'
         ELSE 'superseded' END AS verdict
FROM ({_TYPED_FEED})
"""

NEWEST_FEED_RECORDS = f"""
SELECT rank_no, (rank_no - 1) // 2500 + 1 AS page_no, record_no, inspection_id, inspection_date, dba_name, results
FROM ({ranked_top_n(accepted(), "inspection_date DESC, inspection_id DESC", 10_000)})
"""

_CLEAN_FIELDS = rf"""
SELECT record_no, {NAME_COLUMNS}, {CITY_COORDINATES},
    coalesce({parse_integer("license_")}, 0) AS license_number,
    {RISK_LEVEL} AS risk_level,
    nullif(regexp_extract(zip, '(?:^|[^\pL\pN_])([0-9]{{5}})(?:$|[^\pL\pN_])', 1), '') AS zip_code,
    {INSPECTION_TYPE} AS inspection_type,
    CASE WHEN coalesce(results, '') = '' THEN 'Unknown'
         WHEN titled LIKE '%Pass W/ Conditions%' THEN 'Pass w/ Conditions'
         WHEN titled LIKE '%Pass%' THEN 'Pass'
         WHEN titled LIKE '%Fail%' THEN 'Fail'
         WHEN titled LIKE '%Out Of Business%' THEN 'Out of Business'
         WHEN titled LIKE '%Business Not Located%' THEN 'Business Not Located'
         WHEN titled LIKE '%No Entry%' THEN 'No Entry'
         ELSE titled END AS results
FROM (
    SELECT *, {title_case(strip("results"))} AS titled,
        {parse_decimal("latitude")} AS north, {parse_decimal("longitude")} AS east
    FROM inspection_feed)
"""

CLEAN_BUSINESS_FIELDS = f"""
SELECT record_no, license_number, dba_name, aka_name, facility_name, risk_level FROM ({_CLEAN_FIELDS})
"""

CLEAN_LOCATION_FIELDS = f"SELECT record_no, street_address, zip_code, latitude, longitude FROM ({_CLEAN_FIELDS})"

CLEAN_OUTCOME_FIELDS = f"""
SELECT record_no, inspection_type, results, (results = 'Fail')::INT AS is_failure FROM ({_CLEAN_FIELDS})
"""

# DuckDB regexes do not support lookahead, so a control character is inserted as a sentinel where a comment ends.
_TAGGED_PATTERN = rf"([0-9]+)\.([^-]+)-{WHITESPACE_PATTERN}*Comments:([^\x01]*)"
PARSE_VIOLATIONS_DIRECT = rf"""
WITH marked AS (
    SELECT record_no, violations, regexp_extract_all(
        regexp_replace(violations, '(\|{WHITESPACE_PATTERN}*[0-9]+\.)', chr(1) || '\1', 'g'), '{_TAGGED_PATTERN}') AS tagged
    FROM inspection_feed
), listed AS (
    SELECT record_no, len(tagged) > 0 AS is_tagged,
        if(len(tagged) > 0, tagged, regexp_extract_all(violations, '[0-9]+\.[^|]+')) AS entries
    FROM marked
), unnested AS (
    SELECT record_no, is_tagged, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry FROM listed
), split AS (
    SELECT record_no, entry_no,
        coalesce(try_cast(split_part(entry, '.', 1) AS INT), 0) AS violation_code,
        if(is_tagged, replace(regexp_extract(entry, '{_TAGGED_PATTERN}', 2), chr(1), ''),
           entry[instr(entry, '.') + 1:]) AS wording,
        if(is_tagged, regexp_extract(entry, '{_TAGGED_PATTERN}', 3), '') AS remark
    FROM unnested
)
SELECT record_no, entry_no, violation_code,
    left({title_case(strip("wording"))}, 255) AS violation_description,
    {severity_tier("violation_code")} AS severity_tier,
    {case_by_violation_code("violation_code", "3", "2", "1")} AS severity_weight,
    {strip("remark")} AS inspector_comment
FROM split
"""

PARSE_VIOLATIONS_STAGED = rf"""
WITH listed AS (
    SELECT record_no, list_filter(
        list_transform(string_split(violations, ' | '), lambda piece: {strip("piece")}),
        lambda piece: piece <> '') AS pieces
    FROM inspection_feed
), unnested AS (
    SELECT record_no, generate_subscripts(pieces, 1)::INT AS entry_no, unnest(pieces) AS piece FROM listed
), split AS (
    SELECT record_no, entry_no,
        coalesce(try_cast(regexp_extract(piece, '^([0-9]+)\.', 1) AS INT), 0) AS violation_code,
        regexp_replace(piece, '^[0-9]+\.', '') AS body
    FROM unnested
)
SELECT record_no, entry_no, violation_code,
    left({strip("split_part(body, ' - Comments:', 1)")}, 255) AS violation_description,
    {severity_tier("violation_code")} AS severity_tier,
    {strip("regexp_extract(body, '(?s) - Comments:(.*)', 1)")} AS inspector_comment
FROM split
"""


def cleaned(dedup_keys: str) -> str:
    """Return SQL that cleans the latest valid record per ``dedup_keys``, keeping its record and batch numbers."""
    return f"""
SELECT record_no, batch_no, inspection_id, inspection_date, license_number, dba_name, aka_name, risk_level,
    facility_name, street_address, zip_code, latitude, longitude, inspection_type, results,
    (results = 'Fail')::INT AS is_failure, {DATE_KEY} AS date_key,
    coalesce(heavy, 0)::INT AS priority_violations_count, coalesce(medium, 0)::INT AS serious_violations_count,
    coalesce(light, 0)::INT AS core_violations_count, coalesce(heavy + medium + light, 0)::INT AS total_violations_count
FROM (SELECT record_no, batch_no, inspection_id, inspection_date FROM ({accepted(dedup_keys)}))
JOIN ({_CLEAN_FIELDS}) USING (record_no)
LEFT JOIN (
    SELECT record_no, count(*) FILTER (severity_weight = 3) AS heavy, count(*) FILTER (severity_weight = 2) AS medium,
        count(*) FILTER (severity_weight = 1) AS light
    FROM ({PARSE_VIOLATIONS_DIRECT}) GROUP BY ALL) USING (record_no)
"""


CLEAN_INSPECTIONS = (
    f"SELECT * EXCLUDE (record_no, batch_no) FROM ({cleaned('inspection_id')})"
)

_STAGED_NAME = f"""left(upper({strip("coalesce(dba_name, '')")}), 255)"""
STAGE_INSPECTIONS = f"""
SELECT inspection_id, {_STAGED_NAME} AS dba_name,
    left(upper({strip(or_default("aka_name", _STAGED_NAME))}), 255) AS aka_name,
    coalesce({parse_integer("license_")}, 0) AS license_number,
    left({title_case(strip(or_default("facility_type", "'Restaurant'")))}, 100) AS facility_type,
    left({strip(or_default("risk", "'Unassigned'"))}, 50) AS risk_level,
    left(upper({strip("coalesce(address, '')")}), 255) AS address,
    left(upper({strip(or_default("city", "'CHICAGO'"))}), 50) AS city,
    left(upper({strip(or_default("state", "'IL'"))}), 10) AS state,
    left(coalesce(zip, ''), 10) AS zip_code, inspection_date,
    left({strip(or_default("inspection_type", "'Routine'"))}, 100) AS inspection_type,
    left({strip(or_default("results", "'Pass'"))}, 50) AS results,
    CASE WHEN readable THEN north END AS latitude, CASE WHEN readable THEN east END AS longitude
FROM (
    SELECT *, try_cast(round({parse_decimal("latitude")}, 6) AS DECIMAL(9, 6)) AS north,
        try_cast(round({parse_decimal("longitude")}, 6) AS DECIMAL(9, 6)) AS east,
        (north IS NOT NULL OR coalesce(latitude, '') = '')
            AND (east IS NOT NULL OR coalesce(longitude, '') = '') AS readable
    FROM ({accepted()}))
"""

DATE_DIMENSION = f"""
SELECT DISTINCT date_key, inspection_date AS full_date, year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter, month(full_date)::INT AS month, monthname(full_date) AS month_name,
    isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name, (isodow(full_date) > 5)::INT AS is_weekend
FROM ({CLEAN_INSPECTIONS})
"""

# The next three queries omit the surrogate key because its values are arbitrary.
FACILITY_TYPES_WITHOUT_KEYS = f"""
SELECT DISTINCT facility_name AS raw_name, {FACILITY_CATEGORY} AS standardized_category FROM ({CLEAN_INSPECTIONS})
"""

GEOGRAPHIES_WITHOUT_KEYS = f"""
SELECT street_address, 'CHICAGO' AS city, 'IL' AS state, zip_code, latitude, longitude FROM ({CLEAN_INSPECTIONS})
QUALIFY row_number() OVER (PARTITION BY street_address, zip_code ORDER BY inspection_date DESC, inspection_id DESC) = 1
"""

ESTABLISHMENTS_WITHOUT_KEYS = f"""
SELECT license_number, dba_name,
    last(aka_name ORDER BY inspection_date, inspection_id) AS aka_name,
    last(risk_level ORDER BY inspection_date, inspection_id) AS risk_level,
    min(inspection_date) AS first_inspection_date, max(inspection_date) AS last_inspection_date
FROM ({CLEAN_INSPECTIONS}) GROUP BY license_number, dba_name
"""

RESOLVE_FACT_KEYS = f"""
SELECT inspection_id, date_key, establishment_key, geography_key, facility_type_key, inspection_type, results,
    is_failure, {VIOLATION_COUNT_COLUMNS}, NULL::INT AS days_since_last_inspection, 0 AS prior_failures_cumulative
FROM ({CLEAN_INSPECTIONS}) c
LEFT JOIN dim_establishment USING (license_number, dba_name)
LEFT JOIN dim_geography g ON g.street_address = c.street_address AND g.zip_code IS NOT DISTINCT FROM c.zip_code
LEFT JOIN dim_facility_type ON raw_name = facility_name
QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY {TIEBREAK_KEYS}) = 1
"""
