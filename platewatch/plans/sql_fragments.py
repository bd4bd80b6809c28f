"""DuckDB expressions shared by the cross-check statements.

The statements deliberately reimplement every rule, so that a bug in the Spark code cannot propagate to them.
"""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize(text: str) -> str:
    return f"upper(trim(regexp_replace(coalesce({text}, ''), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' '))"


def title_case(text: str) -> str:
    tokens = f"regexp_extract_all({text}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+')"
    return f"coalesce(array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), ''), '')"


def or_default(text: str, default: str) -> str:
    return f"coalesce(nullif({text}, ''), {default})"


def parse_integer(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '^{WHITESPACE_PATTERN}*([+-]?[0-9]+){WHITESPACE_PATTERN}*$', 1) AS BIGINT)"


def parse_decimal(text: str) -> str:
    number_pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    return f"try_cast(regexp_extract({text}, '^{WHITESPACE_PATTERN}*({number_pattern}){WHITESPACE_PATTERN}*$', 1) AS DECIMAL(38, 30))"


def case_by_violation_code(code: str, priority: str, serious: str, core: str) -> str:
    return f"""CASE WHEN {code} BETWEEN 1 AND 14 THEN {priority}
    WHEN {code} BETWEEN 15 AND 29 THEN {serious} ELSE {core} END"""


def severity_tier(code: str) -> str:
    return case_by_violation_code(
        code,
        "'Priority (Critical)'",
        "'Priority Foundation (Serious)'",
        "'Core (Minor)'",
    )


def ratio_in_hundredths(numerator: str, denominator: str) -> str:
    return f"((200 * ({numerator})::HUGEINT + ({denominator})) // (2 * nullif({denominator}, 0)))"


def ratio(numerator: str, denominator: str) -> str:
    return f"({ratio_in_hundredths(numerator, denominator)} / 100)::DOUBLE"


def percentage(numerator: str, denominator: str) -> str:
    return ratio(f"100 * ({numerator})", denominator)


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)::BIGINT"


def ranked_top_n(statement: str, order_by: str, limit: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {order_by})::INT AS rank_no, * FROM ({statement}) ORDER BY rank_no LIMIT {limit}
"""


FAILURE_COUNT = "count(*) FILTER (is_failure = 1)"
FAILURE_PERCENTAGE = percentage(FAILURE_COUNT, "count(*)")
PRIORITY_TOTAL = total("priority_violations_count")
VIOLATION_COUNT_COLUMNS = "priority_violations_count, serious_violations_count, core_violations_count, total_violations_count"
# If a dimension has duplicate natural keys, a new fact references the row with the lowest surrogate key.
TIEBREAK_KEYS = "establishment_key, geography_key, facility_type_key"
