"""Labels, code lists and buckets that define the warehouse's business vocabulary."""

# Placeholders for missing values. UNKNOWN_CODE is also the reserved business key of a
# dimension's unknown member.
UNKNOWN = "Unknown"
UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_FLAG = "unknown"
UNKNOWN_AIRPORT = "Unknown Airport"
UNKNOWN_REGION = "Unknown Region"
UNKNOWN_COUNTRY = "Unknown Country"

# Continent names by code, and three-letter aliases mapped to their two-letter codes.
CONTINENT_NAMES = {
    "AF": "Africa",
    "AN": "Antarctica",
    "AS": "Asia",
    "EU": "Europe",
    "NA": "North America",
    "NAM": "North America",
    "OC": "Oceania",
    "OCE": "Oceania",
    "SA": "South America",
    "SAM": "South America",
}
CONTINENT_ALIASES = {"NAM": "NA", "OCE": "OC", "SAM": "SA"}

# Standard flight statuses in report order, and the lowercase spellings that map to them.
ON_TIME = "On Time"
DELAYED = "Delayed"
CANCELLED = "Cancelled"
STANDARD_STATUSES = (ON_TIME, DELAYED, CANCELLED)
STATUS_SPELLINGS = {
    "on time": ON_TIME,
    "ontime": ON_TIME,
    "delayed": DELAYED,
    "cancelled": CANCELLED,
    "canceled": CANCELLED,
}

# Standard gender labels keyed by lowercase spelling. Any other value is title-cased.
GENDER_SPELLINGS = {"male": "Male", "female": "Female"}

# Month names are in English regardless of locale.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# Valid passenger age range, and age groups keyed by lower bound.
MIN_AGE = 0
MAX_AGE = 120
AGE_GROUPS = {0: "0-17", 18: "18-25", 26: "26-35", 36: "36-45", 46: "46-60", 61: "60+"}

# Navigation aids (navaids): count buckets keyed by lower bound, equipment type families,
# and transmitter power levels in ascending order.
NAVAID_COUNT_BUCKETS = {0: "0", 1: "1", 2: "2-3", 4: "4+"}
NO_NAVAID = "No Navaid"
MIXED_NAVAIDS = "Mixed"
NAVAID_FAMILIES = {
    "NDB Family": ("NDB", "NDB-DME"),
    "Radio Nav": ("VOR", "VOR-DME", "VORTAC", "TACAN", "DME"),
}
POWER_LEVELS = ("LOW", "MEDIUM", "HIGH")

# Default profile for an airport with no recorded navaids.
EMPTY_NAVAID_PROFILE = {
    "has_navaid": "N",
    "navaid_count": 0,
    "navaid_count_bucket": "0",
    "navaid_type_group": NO_NAVAID,
    "dominant_usage_type": UNKNOWN_CODE,
    "max_power": UNKNOWN_CODE,
}
