"""Business rules for a single jurisdiction.

Jobs take a ``Rules`` argument and default to ``DEFAULT_RULES``. Configure another city with
``dataclasses.replace(DEFAULT_RULES, city=..., box=...)``.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Placeholders for missing values.
MISSING_DATE = date(2000, 1, 1)
MISSING_LICENSE = 0
MISSING_CODE = 0
PLACEHOLDER_ZIP = "00000"
UNKNOWN_NAME = "UNKNOWN"
UNKNOWN_ADDRESS = "UNKNOWN ADDRESS"
UNKNOWN_RESULT = "Unknown"
UNASSIGNED_RISK = "Unassigned"

# Violation severity tiers.
PRIORITY_TIER = "Priority (Critical)"
SERIOUS_TIER = "Priority Foundation (Serious)"
CORE_TIER = "Core (Minor)"

# Inspection results referenced by reports.
PASS = "Pass"
CONDITIONAL_PASS = "Pass w/ Conditions"
FAIL = "Fail"
CLOSED_RESULTS = ("Out of Business", "Business Not Located")

UP_TO_DATE = "Up to Date"


@dataclass(frozen=True)
class KeywordRule:
    """Assigns ``label`` to text that contains any of ``words``, or all of them if ``need_all`` is set."""

    label: str
    words: tuple[str, ...]
    need_all: bool = False


@dataclass(frozen=True)
class BoundingBox:
    """The inclusive range of plausible coordinates."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class InspectionMandate:
    """The maximum allowed interval between inspections for a risk level."""

    risk_level: str
    days: int
    overdue_status: str


@dataclass(frozen=True)
class HotspotScale:
    """Weights and tier thresholds for scoring a zip code by failure rate and priority violations per inspection."""

    failure_weight: Decimal = Decimal("0.6")
    priority_weight: Decimal = Decimal(15)
    priority_cap: Decimal = Decimal(40)
    high_from: Decimal = Decimal(40)
    moderate_from: Decimal = Decimal(25)


@dataclass(frozen=True)
class Rules:
    """Keyword rules are evaluated in order and the first match wins. Mandates are listed most urgent first."""

    # City and state assigned to every address, and the bounding box for valid coordinates.
    city: str = "CHICAGO"
    state: str = "IL"
    box: BoundingBox = BoundingBox(south=41.60, north=42.10, west=-87.95, east=-87.50)

    # Facility categories, matched by keyword in the upper-cased facility label.
    facility_categories: tuple[KeywordRule, ...] = (
        KeywordRule("Restaurant", ("RESTAURANT",)),
        KeywordRule("Grocery Store", ("GROCERY", "SUPERMARKET")),
        KeywordRule("School / Daycare", ("SCHOOL", "DAYCARE", "CHILD", "HEAD START")),
        KeywordRule("Bakery", ("BAKERY",)),
        KeywordRule("Mobile Food Vendor", ("MOBILE", "FOOD TRUCK", "CART")),
        KeywordRule(
            "Bar / Tavern", ("LIQUOR", "TAVERN", "BAR", "LOUNGE", "PUB", "BREW")
        ),
        KeywordRule(
            "Wholesale / Distribution", ("WHOLESALE", "DISTRIBUTOR", "COMMISSARY")
        ),
        KeywordRule(
            "Healthcare Facility", ("HOSPITAL", "NURSING", "HEALTH", "LONG TERM")
        ),
        KeywordRule("Pop-up / Special Event", ("SPECIAL EVENT", "POPUP")),
    )
    other_facility: str = "Other / General Food Service"

    # Inspection categories, matched by keyword in the upper-cased inspection type.
    inspection_categories: tuple[KeywordRule, ...] = (
        KeywordRule(
            "Canvass Re-Inspection", ("CANVASS", "RE-INSPECTION"), need_all=True
        ),
        KeywordRule("Routine Canvass", ("CANVASS",)),
        KeywordRule(
            "Complaint Re-Inspection", ("COMPLAINT", "RE-INSPECTION"), need_all=True
        ),
        KeywordRule("Complaint", ("COMPLAINT",)),
        KeywordRule("License Initial / Renewal", ("LICENSE",)),
        KeywordRule("Suspected Food Poisoning", ("FOOD POISONING", "SUSPECT")),
    )
    other_inspection: str = "Other Administrative"

    # Risk levels, matched by number or name in the upper-cased risk text.
    risk_levels: tuple[KeywordRule, ...] = (
        KeywordRule("High", ("1", "HIGH")),
        KeywordRule("Medium", ("2", "MEDIUM")),
        KeywordRule("Low", ("3", "LOW")),
    )

    # Standardized results, matched by keyword in the title-cased result.
    results: tuple[KeywordRule, ...] = (
        KeywordRule(CONDITIONAL_PASS, ("Pass W/ Conditions",)),
        KeywordRule(PASS, ("Pass",)),
        KeywordRule(FAIL, ("Fail",)),
        KeywordRule("Out of Business", ("Out Of Business",)),
        KeywordRule("Business Not Located", ("Business Not Located",)),
        KeywordRule("No Entry", ("No Entry",)),
    )

    # Inclusive ranges of violation codes; every other code is a core violation.
    priority_codes: tuple[int, int] = (1, 14)
    serious_codes: tuple[int, int] = (15, 29)

    # Maximum days between inspections for each risk level, and the status assigned once that is exceeded.
    mandates: tuple[InspectionMandate, ...] = (
        InspectionMandate("High", 365, "CRITICAL OVERDUE"),
        InspectionMandate("Medium", 730, "MODERATE OVERDUE"),
        InspectionMandate("Low", 1095, "LOW OVERDUE"),
    )
    default_mandate_days: int = 365

    hotspots: HotspotScale = HotspotScale()


DEFAULT_RULES = Rules()
