"""Domain vocabularies, code sets and thresholds, used as default arguments by the operators."""

# Raw inspection results for which the violations field may be empty.
PASSING_RESULTS = ("Pass", "Pass w/ Conditions")

# Canonical city names for fuzzy matching, and the minimum similarity under the default and strict rule sets.
CITY_VOCABULARY = ("chicago", "berwyn")
CITY_SIMILARITY_THRESHOLD = 0.8
STRICT_CITY = "chicago"
STRICT_CITY_SIMILARITY_THRESHOLD = 0.7
STRICT_CITY_ALIASES = ("chicagochicago",)

# Mappings from normalized values (lowercase, no punctuation) to their canonical stored names.
RISK_LEVELS = {"risk 1 high": "high", "risk 2 medium": "medium", "risk 3 low": "low"}
INSPECTION_TYPE_ALIASES = {"license reinspection": "license"}
RESULT_ALIASES = {"pass w conditions": "pass_w_conditions"}

# Facility categories and their keywords. Order matters: the first matching category is used.
FACILITY_KEYWORDS = (
    (
        "condiments",
        ("juice bar", "ice cream", "dessert", "donut", "snack", "gym", "herbal"),
    ),
    ("school", ("school", "charter", "public shcool", "teaching")),
    ("butcher", ("butcher", "meat", "slaughter", "live")),
    (
        "supportive_living",
        (
            "assisted living",
            "supportive",
            "senior",
            "rehab",
            "adult daycare",
            "nursing home",
            "long term care",
        ),
    ),
    (
        "event",
        (
            "event",
            "venue",
            "hall",
            "rooftop",
            "banquet",
            "theater",
            "catering",
            "stadium",
        ),
    ),
    ("gas_station", ("station", "convenient store")),
    ("restaurant", ("restaurant", "diner", "taqueria", "bar", "pub", "cafeteria")),
    ("mobile", ("mobil", "dispenser", "truck", "prepared", "hot dog")),
    ("grocery", ("grocery", "market", "store", "food mart")),
    ("coffee", ("coffee", "tea", "cafe", "espresso", "kiosk")),
    ("bakery", ("bakery", "paleteria")),
    ("bar", ("tavern", "liquor", "lounge", "brewery")),
    ("cooking_school", ("cooking", "culinary", "training", "chef")),
    ("child_services", ("daycare", "child", "youth")),
    ("church", ("church", "faith", "religious")),
    ("commissary", ("commissary", "shared kitchen", "shelter")),
    ("pantry", ("pantry", "free food")),
    ("hotel", ("hotel", "lodge", "inn")),
    ("warehouse", ("warehouse", "distribution")),
    ("facility", ("facility", "services")),
)
STRICT_FACILITY_KEYWORDS = (("hospital", ("hospital", "clinic")), *FACILITY_KEYWORDS)

# Inspection families and their keywords, in priority order.
INSPECTION_FAMILY_KEYWORDS = (
    ("routine", ("canvass",)),
    ("license", ("license",)),
    ("complaint", ("complaint",)),
    ("consultation", ("consultation",)),
    ("food_poisoning", ("food poisoning",)),
    ("complaint", ("short form",)),
    ("recent", ("recent",)),
    ("noninspection", ("noninspection",)),
)

# Normalized inspection types triggered by a complaint.
COMPLAINT_TYPES = ("complaint", "complaint re inspection", "short form complaint")

# Violation codes with individual flag columns, and code groups that share a flag column.
COMMON_CODES = (1, 2, 3, 4, 6, 7, 38)
CODE_GROUPS = {
    "supervision": (1, 2),
    "employee_health": (3, 4),
    "contamination": (23, 24, 25, 26, 27, 28),
    "temp_control": (18, 19, 20, 21, 22),
    "food_source": (11, 12, 13, 14),
    "equipment": (47, 49, 50, 51, 52),
}
FLAGGED_CODES = tuple(sorted(set(COMMON_CODES).union(*CODE_GROUPS.values())))

# Handwashing violation codes: the default set, and a broader set that also covers personal hygiene.
HANDWASHING_CODES = (5, 9, 10, 33, 34, 36, 61)
WIDE_HANDWASHING_CODES = (5, 6, 7, 8, 33, 34, 36, 60, 61)

# Codes treated as critical when building labels for the next-inspection models.
PRIORITY_CODES = tuple(range(1, 25))

# Minimum citation count and failure rate for a code to be flagged as critical in the events table.
CRITICAL_MIN_MENTIONS = 100
CRITICAL_MIN_FAIL_SHARE = 0.7

# Venue categories and the place types that map to them, in priority order.
VENUE_CATEGORIES = (
    ("bar/alcohol", ("bar", "liquor_store", "night_club")),
    ("takeout", ("meal_delivery", "meal_takeaway")),
    ("bakery", ("bakery",)),
    ("cafe", ("cafe",)),
)

# Place types used as model features.
VENUE_TYPES = ("cafe", "bar", "bakery", "meal_takeaway", "meal_delivery", "night_club")

# The business status of a place that is open.
OPEN_STATUS = "OPERATIONAL"

# Recommendations in ascending order of severity. Reports recommend a pass only for scores below the threshold.
DECISIONS = ("pass", "conditional_pass", "confident_fail")
REPORT_THRESHOLD = 0.25

# Default random seed for sampling, splitting and model training.
SEED = 42
