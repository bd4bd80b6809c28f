"""Map free text to standard labels and violation codes to severities."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, upper, when

from platewatch.functions.text import normalize, default_if_empty, strip, title_case
from platewatch.rules import (
    CORE_TIER,
    DEFAULT_RULES,
    FAIL,
    PRIORITY_TIER,
    SERIOUS_TIER,
    UNASSIGNED_RISK,
    UNKNOWN_RESULT,
    KeywordRule,
    Rules,
)


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def classify(
    text: Column, keyword_rules: Sequence[KeywordRule], default: Column | str
) -> Column:
    """Return the label of the first matching rule. Keywords match as substrings, so BARBECUE matches BAR."""

    def matches(rule: KeywordRule) -> Column:
        return reduce(
            operator.and_ if rule.need_all else operator.or_,
            map(text.contains, rule.words),
        )

    return first_match(((matches(rule), rule.label) for rule in keyword_rules), default)


def facility_category(facility_name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a normalized facility label to its category."""
    return classify(facility_name, rules.facility_categories, rules.other_facility)


def inspection_category(text: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a raw inspection type to its category."""
    return classify(
        normalize(text), rules.inspection_categories, rules.other_inspection
    )


def risk_level(text: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a raw risk string such as ``Risk 1 (High)`` to its risk level."""
    return classify(upper(text), rules.risk_levels, UNASSIGNED_RISK)


def inspection_result(text: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Standardize a raw inspection result. Unrecognized values are kept and title-cased."""
    title_cased = title_case(strip(default_if_empty(text, UNKNOWN_RESULT)))
    return classify(title_cased, rules.results, title_cased)


def failure_flag(result: Column) -> Column:
    """Return 1 if the cleaned result is exactly ``Fail``, and 0 for any other non-null result."""
    return (result == FAIL).cast("int")


def is_one_of(label: Column | str, *values: str) -> Column:
    """Check whether a label is in ``values``, ignoring case because the two load routes case some results differently."""
    return lower(label).isin([value.lower() for value in values])


def map_severity(
    code: Column, rules: Rules, priority: object, serious: object, core: object
) -> Column:
    """Map a violation code to ``priority``, ``serious`` or ``core`` according to its code range."""
    cases = [
        (code.between(*rules.priority_codes), priority),
        (code.between(*rules.serious_codes), serious),
    ]
    return first_match(cases, core)


def severity_tier(code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the severity tier of a violation code."""
    return map_severity(code, rules, PRIORITY_TIER, SERIOUS_TIER, CORE_TIER)


def severity_weight(code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the severity weight of a violation code: 3 for priority, 2 for serious and 1 otherwise."""
    return map_severity(code, rules, 3, 2, 1)
