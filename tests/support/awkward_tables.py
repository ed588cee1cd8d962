"""Generate small tables of dirty, edge-case data that still satisfy their declared keys.

All names and deliberately malformed values are synthetic. To simulate skew, one airport, one
passenger and one navaid's associated airport each account for about a third of their table's rows.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from aeromart import schemas
from aeromart.schemas import Table

PADDING = ["", "", "", "", " ", "\t", "\r\n", "\r", " ", "  ", "\u3000", "\u0085"]
NAMES = [
    "Ash Field",
    "ash  field",
    "Birch, Upper",
    'The "Cedar"',
    "back\\slash\\",
    "#hash",
    "O'Élm",
    "Ωμέγα 🛫",
    "a|b",
    "NA",
    "UNKNOWN",
    "Unknown",
    "long " * 900,
]
CONTINENTS = ["AF", "an", "AS", "EU", "NA", "NAM", "oc", "OCE", "SA", "SAM", "ZZ"]
COUNTRIES = ["AA", "bb", "CC", "NA", "DD", "UNKNOWN"]
REGIONS = ["AA-1", "aa-2", "BB-1", "CC-1", "NA", "XX-9", "UNKNOWN"]
CODES = [*[f"C{n}" for n in range(40)], "c1", "0", "-", "I3", "UNKNOWN"]
IDENTS = [*[f"I{n}" for n in range(45)], "i1", "C2", "UNKNOWN"]
STATUSES = [
    "On Time",
    "ON  TIME",
    "ontime",
    "Delayed",
    "delayed",
    "Cancelled",
    "CANCELED",
]
NONSTANDARD_STATUSES = [
    "On-Time",
    "Diverted",
    "diverted",
    "Unknown",
    "UNKNOWN",
    'said, "late"',
]
DATES = [
    *[
        "2025-06-28",
        "6/28/2025",
        "28-6-2025",
        "03/04/2025",
        "12/31/2024",
        "13/1/2025",
        "1-2-2023",
    ],
    *[
        "2/29/2024",
        "2/29/2025",
        "13/13/2025",
        "6/28-2025",
        "6/28/25",
        "2025-6-28",
        "0/1/2025",
    ],
    *["0001-01-01", "0000-01-01", "1/1/0000", "10/10/1582", "12/30/2011", "9999-12-31"],
    *["2025-06-28 10:00", "６/28/2025", "2025-06-28T"],
]
AGES = [
    *[
        "0",
        "17.9",
        "18",
        "25",
        "26",
        "+42",
        "60",
        "61",
        "120.7",
        "121",
        "-0.5",
        "-1",
        ".5",
        "5.",
    ],
    *[
        "1e2",
        "1e999",
        "1e-999",
        "99999999999",
        "nan",
        "inf",
        "1d",
        "0x10",
        "41,5",
        "4 1",
        "٣",
    ],
]
AIRPORT_TYPES = ["large_airport", "small_airport", "balloon_port", "Unknown", "UNKNOWN"]
NAVAID_TYPES = ["NDB", "ndb-dme", "NDB", "VOR", "DME", "ILS"]


class _RecordGenerator(random.Random):
    def dirty(self, values: Sequence[str], hot: str | None = None) -> str | None:
        """Return a padded value, blank or null, or the hot key (if set) a third of the time."""
        if hot and self.random() < 1 / 3:
            return hot
        if self.random() < 0.06:
            return None
        value = "" if self.random() < 0.06 else self.choice(values)
        return self.choice(PADDING) + value + self.choice(PADDING)

    def raw(
        self, count: int, hot: dict[str, str], **columns: Sequence[str]
    ) -> list[dict]:
        """Generate unordered raw records whose ``src_pos`` may be negative or very large."""
        return [
            {
                "src_pos": position,
                **{c: self.dirty(v, hot.get(c)) for c, v in columns.items()},
            }
            for position in self.sample(range(-(2**40), 2**61), count - 2) + [0, -7]
        ]

    def members(
        self, key: str, keys: Sequence[int], **columns: Sequence[object]
    ) -> list[dict]:
        return [
            {key: k, **{c: self.choice(values) for c, values in columns.items()}}
            for k in keys
        ]


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = _RecordGenerator(seed)
    return {**_raw_tables(rng), **_dimensions(rng), schemas.FACT: _facts(rng)}


def _raw_tables(rng: _RecordGenerator) -> dict[Table, list[dict]]:
    flights = rng.raw(
        1500,
        hot={"arrival_airport": "C1", "passenger_id": "000000"},
        passenger_id=[
            *[f"p{n}" for n in range(150)],
            "P1",
            "UNKNOWN",
            "unknown",
            "a|b",
            "|",
        ],
        first_name=[*NAMES[:6], "a"],
        last_name=[*NAMES[3:9], "b"],
        gender=[
            "male",
            "FEMALE",
            "non-binary",
            "n/a",
            "WON'T  SAY",
            "x2y",
            "éB",
            "男x",
        ],
        age=AGES,
        nationality=NAMES[:8],
        airport_name=NAMES,
        airport_country_code=[*COUNTRIES, "QQ"],
        country_name=NAMES[:9],
        airport_continent=CONTINENTS,
        continents=NAMES[:3],
        departure_date=DATES,
        arrival_airport=[*CODES, "X1", "x2"],
        pilot_name=NAMES[:9],
        flight_status=STATUSES * 4 + NONSTANDARD_STATUSES,
    )
    flights += [
        {**rng.choice(flights[:20]), "src_pos": -(2**41) - n} for n in range(40)
    ]
    for flight in flights:
        delay = timedelta(days=rng.choice([0, 1, 7, 8, 62, 186, 187]) + rng.random())
        flight["received_at"] = datetime(2024, 12, 31) + delay
    return {
        schemas.RAW_FLIGHTS: flights,
        schemas.RAW_AIRPORTS: rng.raw(
            70,
            hot={},
            ident=IDENTS,
            type=AIRPORT_TYPES,
            name=[*NAMES, *[f"Field {n}" for n in range(40)]],
            continent=CONTINENTS,
            iso_country=[*COUNTRIES, "RR"],
            iso_region=[*REGIONS, "RR-1"],
            municipality=NAMES[:4],
            scheduled_service=["yes", "NO", "maybe"],
            iata_code=CODES,
        ),
        schemas.RAW_COUNTRIES: rng.raw(
            10, {}, code=COUNTRIES, name=NAMES, continent=CONTINENTS
        ),
        schemas.RAW_REGIONS: rng.raw(
            14,
            {},
            code=REGIONS,
            name=NAMES,
            iso_country=COUNTRIES,
            continent=CONTINENTS,
        ),
        schemas.RAW_NAVAIDS: rng.raw(
            130,
            hot={"associated_airport": "I1"},
            id=["1", "007", "x"],
            filename=NAMES[:5],
            ident=["ab", "CD"],
            name=NAMES,
            type=NAVAID_TYPES,
            iso_country=COUNTRIES,
            usage_type=["HI", "lo", "BOTH"],
            power=["LOW", "medium", "HIGH", "UNKNOWN", "FAINT", "weak"],
            associated_airport=[*IDENTS, "NOWHERE"],
        ),
    }


def _dimensions(rng: _RecordGenerator) -> dict[Table, list[dict]]:
    days = [date(2023, 1, 2) + timedelta(days=29 * n) for n in range(25)]
    dates = [
        {
            "date_key": 0,
            "day_of_month": 0,
            "month": 0,
            "month_name": "Unknown",
            "year": 0,
        }
    ]
    dates += [
        {
            "date_key": key,
            "full_date": None if key % 7 == 0 else day,
            "day_of_month": day.day,
            "month": day.month,
            "month_name": rng.choice([f"{day:%B}", f"{day:%b}"]),
            "quarter": {5: None, 11: "", 17: "Unknown"}.get(
                key, f"Q{(day.month + 2) // 3}"
            ),
            "year": day.year,
        }
        for key, day in enumerate(days, start=1)
    ]
    continents = ["Europe", "Asia", "Asia", "Unknown", "UNKNOWN"]
    stored_names = [*NAMES, " padded ", "two\nlines"]
    statuses = [
        "Unknown",
        "On Time",
        "Delayed",
        "Cancelled",
        "delayed",
        "Unknown",
        "Delayed",
    ]
    return {
        schemas.DATE: dates,
        schemas.COUNTRY: rng.members(
            "country_key",
            range(8),
            country_code=COUNTRIES,
            country_name=[*NAMES[:5], "Unknown Country"],
            continent_name=continents,
        ),
        # This dimension deliberately omits the unknown member.
        schemas.REGION: rng.members(
            "region_key",
            range(1, 19),
            region_code=REGIONS,
            region_name=[*stored_names, "Unknown Region"],
            country_code=COUNTRIES,
            continent_name=["Elsewhere"],
        ),
        schemas.AIRPORT: rng.members(
            "airport_key",
            [*range(-1, 38), 2**40],
            airport_ident=[*IDENTS[:25], *["UNKNOWN"] * 8],
            airport_name=[*stored_names, "Unknown Airport"],
            departure_airport_code=[*CODES[:8], "X1", None, None],
            airport_type=AIRPORT_TYPES,
            municipality=NAMES[:4],
            scheduled_service=["yes", "yes", "no", "YES", "unknown"],
            region_code=REGIONS,
            country_code=COUNTRIES[:2],
            has_navaid=["Y", "N"],
            navaid_count=range(5),
            navaid_count_bucket=["0", "1", "2-3", "4+", "unknown"],
            navaid_type_group=["Mixed", "Radio Nav", "No Navaid"],
            dominant_usage_type=["HI", "LO", "it's", "UNKNOWN"],
            max_power=["LOW", "HIGH", "a\\b", "UNKNOWN"],
        ),
        schemas.PASSENGER: rng.members(
            "passenger_key",
            range(0, 240, 2),
            passenger_id=[*[f"p{n}" for n in range(60)], "UNKNOWN", *[None] * 10],
            first_name=[*NAMES[:3], "a", "", None],
            last_name=[*NAMES[3:6], "b", None],
            gender=["Male", "Female", "N/A", "Unknown"],
            age=[*range(-2, 130, 3), None, None],
            age_group=["0-17", "26-35", "60+", "Unknown", "unknown"],
            nationality=NAMES[:9],
        ),
        schemas.STATUS: [
            dict(zip(schemas.STATUS.columns, row)) for row in enumerate(statuses)
        ],
    }


def _facts(rng: _RecordGenerator) -> list[dict]:
    """Generate fact rows with some orphaned values in every foreign key and record counts of 0-2."""
    facts = []
    for fact_id in rng.sample(range(-50, 10**10), 2500):
        status = rng.choice([*range(8), *[1, 2, 3] * 8])
        facts.append(
            {
                "fact_id": fact_id,
                "date_key": rng.randrange(27),
                "airport_key": 3 if rng.random() < 1 / 3 else rng.randrange(-1, 40),
                "region_key": rng.randrange(20),
                "country_key": rng.choice([*range(8)] * 4 + [99]),
                "passenger_key": (
                    0 if rng.random() < 1 / 3 else rng.randrange(0, 250, 2)
                ),
                "flight_status_key": status,
                "flight_record_count": rng.choice([1, 1, 1, 1, 2, 0]),
                "delayed_flag": int(status in (2, 6)),
                "cancelled_flag": int(status == 3),
                "ontime_flag": int(status == 1),
            }
        )
    return facts
