"""Normalize US addresses and parse them into components."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    create_map,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    try_element_at,
)

from lotline.functions.text import fold_case_and_accents

# Standard USPS abbreviations for common street suffixes and directions.
STREET_SUFFIXES = {
    "ALLEY": "ALY",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "COVE": "CV",
    "CRESCENT": "CRES",
    "CROSSING": "XING",
    "DRIVE": "DR",
    "EXPRESSWAY": "EXPY",
    "FREEWAY": "FWY",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "LOOP": "LOOP",
    "PARKWAY": "PKWY",
    "PIKE": "PIKE",
    "PLACE": "PL",
    "PLAZA": "PLZ",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
    "TURNPIKE": "TPKE",
    "WAY": "WAY",
}
DIRECTIONS = {
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
}

# Applied in order: remove parenthesized or quoted remarks, remove periods and apostrophes, map
# unit designators to UNIT, treat other symbols as word separators, and pad commas with spaces.
NORMALIZATION_RULES = (
    (r'\([^()]*+(?:\)|\z)|"[^"]*+"', " "),
    (r"[.'’]", ""),
    (r"\b(?:APARTMENT|APT|SUITE|STE|UNIT)\b\s*+#?|#", " UNIT "),
    (r"[^\p{L}\p{Nd},/-]+", " "),
    (r" ?,[ ,]*+", " , "),
)

_SUFFIX = "(?:" + "|".join(STREET_SUFFIXES.values()) + ")"
_DIRECTION = "(?:" + "|".join(DIRECTIONS.values()) + ")"
_WORD = r"(?!UNIT )[^ ,]++ "

# Matches the street. In a normalized address, every word and comma is followed by one space.
_STREET = "|".join(
    (
        # End at the last suffix if a unit, a comma or nothing follows: 'OLD CT ST NW , '
        rf"[^,]+? (?:{_SUFFIX} )++(?:{_DIRECTION} )?(?=UNIT |, |\z)",
        # End at the first suffix if the city follows directly: 'MAIN ST ST LOUIS '
        rf"[^,]+? {_SUFFIX} ",
        # With no suffix, end at the unit, comma or ZIP code: 'BROADWAY UNIT 4 '
        rf"(?:(?!\d{{5}}\b){_WORD})*+",
    )
)

ADDRESS_PARTS = ("house_number", "street", "unit", "city", "state", "zip")

# One capture group per part, in ADDRESS_PARTS order. A prefix such as 'LOT AT ' is not captured.
ADDRESS_PATTERN = (
    r"\A(?:[A-Z ]* AT (?=\d))?+"
    r"(\d[^ ,]*+ (?:\d/\d )?+)?+"
    rf"((?>{_STREET}))(?:, )?+"
    r"(?:UNIT ([^ ,]++) (?:, )?+)?+"
    r"(.*?)(?:, )?(?:(?<![^ ])([A-Z]{2}) )?(?:, )?(?:(?<![^ ])(\d{5})(?:-\d{4})? )?\z"
)


def normalize_address(address: Column) -> Column:
    """Uppercase, strip accents and abbreviate, leaving one space after each word and comma."""
    normalized = fold_case_and_accents(address)
    for pattern, replacement in NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    entries = chain.from_iterable({**STREET_SUFFIXES, **DIRECTIONS}.items())
    abbreviations = create_map(*map(lit, entries))
    words = transform(
        split(btrim(normalized, lit(" ,-/")), " "),
        lambda word: coalesce(try_element_at(abbreviations, word), word),
    )
    return concat(array_join(words, " "), lit(" "))


def split_address(address: Column) -> Column:
    """Split an address into an array in `ADDRESS_PARTS` order. Missing parts are blank."""
    group_refs = "|".join(f"${number}" for number in range(1, len(ADDRESS_PARTS) + 1))
    return split(
        regexp_replace(normalize_address(address), ADDRESS_PATTERN, group_refs), r"\|"
    )


def format_address_part(part: Column) -> Column:
    """Format a normalized address or address part for display; return null if it is blank."""
    return nullif(trim(replace(part, lit(" , "), lit(" "))), lit(""))
