"""Parse free-form addresses into number, street, unit, city, state, postal code and remarks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import null_if_empty

# Address tokens mapped to their postal abbreviations.
STREET_TYPES = {
    "ALLEY": "ALY",
    "AV": "AVE",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "COVE": "CV",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PIKE": "PIKE",
    "PLACE": "PL",
    "PLAZA": "PLZ",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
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
TITLES = {"FORT": "FT", "MOUNT": "MT", "SAINT": "ST"}


def _build_alternation(words: Mapping[str, str]) -> str:
    return "|".join(sorted({*words, *words.values()}))


_TYPE, _DIRECTION, _TITLE = map(_build_alternation, (STREET_TYPES, DIRECTIONS, TITLES))
_NUMBER = r"\d+[A-Z]?(?:-\d+| \d/\d)?"
# In "7 WEST AVE", "WEST" is the street name rather than a direction.
_NOT_BEFORE_STREET_TYPE = rf"(?!(?:{_TYPE})$)"
# A leading "care of" name, or any quoted or parenthesized text.
_REMARK = r'^\s*C/O\b\D*+(?=\d)|"[^"]*+"|\([^()]*+\)'
# Remarks, periods and any whitespace.
_NOISE = rf"(?:{_REMARK}|[.\h\v])++"
_ADDRESSEE = r"^[^\d,]*+,(?=\d+[A-Z]? )"
_UNIT_WORD = "UNIT|APT|APARTMENT|SUITE|STE"
_UNIT_BODY = rf"(?:(?:{_UNIT_WORD}) ?#?|#) ?([A-Z]?-?\d[\w-]*|(?<=[ #])[A-Z](?=,|$))"
_UNIT = rf"(?:^|[ ,]){_UNIT_BODY}"
# Within a remark, a unit must stand alone: "(APT 3)" matches, but "(SEE DEED #3)" does not.
_UNIT_IN_REMARK = rf"(?:^|,){_UNIT_BODY}(?=,|$)"
# A ZIP or ZIP+4 code at the end of an address segment, unless it is a unit or box number.
_POSTAL_CODE = (
    rf"[ ,](?=\d{{5}})(?<!(?:\b(?:{_UNIT_WORD}|BOX)|#) )(\d{{5}}(?:-\d{{4}})?)(?=,|$)"
)
# Two trailing letters. Unless they follow a comma, they must not be a street type or direction.
_STATE = rf"(?:,[A-Z][A-Z]| [A-Z][A-Z]\b(?<! (?:{_TYPE}|{_DIRECTION})))$"
# The street ends at the first street type that follows a word of the street name.
_STREET_THEN_CITY = (
    rf"^((?:{_NUMBER} )?+(?:(?:{_DIRECTION}) )?.+? (?:{_TYPE})(?: (?:{_TYPE}|{_DIRECTION})$)?+)"
    r"(?: (.+))?$"
)
_STREET = (
    rf"^(?:({_NUMBER}) )?(?:({_DIRECTION}) {_NOT_BEFORE_STREET_TYPE})?(?:({_TITLE}) {_NOT_BEFORE_STREET_TYPE})?"
    rf"(.*?)(?: ({_TYPE})(?: ({_DIRECTION}))?)?$"
)


def parse_addresses(sales: DataFrame) -> DataFrame:
    """Parse each non-null address into its components, independently of other records.

    Each step extracts a component from the working `text` column until only the street remains.
    """
    address_cols = [
        F.col("property_address").alias("property"),
        F.col("owner_address").alias("owner"),
    ]
    return (
        sales.unpivot(
            ["unique_id", "parcel_id"], address_cols, "address_kind", "raw_address"
        )
        .filter(F.col("raw_address").isNotNull())
        .withColumn(
            "text",
            _normalize_commas(F.regexp_replace(F.upper("raw_address"), _NOISE, " ")),
        )
        .withColumn(
            "postal_code", null_if_empty(F.regexp_extract("text", _POSTAL_CODE, 1))
        )
        .withColumn("text", F.regexp_replace("text", _POSTAL_CODE, ""))
        .transform(_extract_state)
        .transform(_extract_unit)
        .transform(_parse_remarks)
        .withColumn("text", F.regexp_replace("text", _ADDRESSEE, ""))
        .transform(_extract_city)
        .transform(_extract_street)
    )


def nearest_street_types(word: Column) -> Column:
    """Return the abbreviations of street types whose full or short form is one typo from `word`.

    A typo is an edit distance of 1, or 2 if the letters are only reordered.
    """
    abbreviations = {**STREET_TYPES, **{abbr: abbr for abbr in STREET_TYPES.values()}}

    def is_fuzzy_match(candidate: Column, _: Column) -> Column:
        is_anagram = F.sort_array(F.split(word, "")) == F.sort_array(
            F.split(candidate, "")
        )
        return F.levenshtein(word, candidate, 2).between(
            1, F.when(is_anagram, 2).otherwise(1)
        )

    return F.map_values(F.map_filter(_as_map(abbreviations), is_fuzzy_match))


def _extract_state(rows: DataFrame) -> DataFrame:
    text, suffix = F.col("text"), F.col("ending")
    return (
        rows.withColumn("ending", F.regexp_extract(text, _STATE, 0))
        .withColumn("state", null_if_empty(F.substring(suffix, 2, 2)))
        .withColumn("text", F.left(text, F.length(text) - F.length(suffix)))
        .drop("ending")
    )


def _extract_unit(rows: DataFrame) -> DataFrame:
    text = F.col("text")
    units = F.array_join(F.regexp_extract_all(text, F.lit(_UNIT)), " ")
    without_unit = _normalize_commas(F.regexp_replace(text, _UNIT, ","))
    return (
        rows.withColumn("lacked_comma", ~text.contains(","))
        .withColumn("unit", null_if_empty(units))
        .withColumn(
            "text", F.when(F.col("unit").isNull(), text).otherwise(without_unit)
        )
    )


def _parse_remarks(rows: DataFrame) -> DataFrame:
    """Extract `remarks`, moving any unit in them to `unit` if the address itself has none."""
    matches = F.regexp_extract_all(F.upper("raw_address"), F.lit(_REMARK), 0)
    normalized = _normalize_commas(
        F.regexp_replace(F.array_join(matches, ","), r'[()".\h\v]+', " ")
    )
    remarks = F.col("remarks")
    units = F.array_join(F.regexp_extract_all(remarks, F.lit(_UNIT_IN_REMARK)), " ")
    without_unit = _normalize_commas(F.regexp_replace(remarks, _UNIT_IN_REMARK, ""))
    remaining_remarks = F.when(F.col("unit").isNull(), without_unit).otherwise(remarks)
    may_have_remarks = F.col("raw_address").rlike('["(/]')
    return rows.withColumn("remarks", F.when(may_have_remarks, normalized)).withColumns(
        {
            "unit": F.coalesce("unit", null_if_empty(units)),
            "remarks": null_if_empty(
                F.replace(remaining_remarks, F.lit(","), F.lit(", "))
            ),
        }
    )


def _extract_city(rows: DataFrame) -> DataFrame:
    text, city = F.col("text"), F.col("city")
    has_region = F.coalesce("state", "postal_code").isNotNull()
    is_city_only = has_region & ~text.rlike(rf"^\d| (?:{_TYPE})\b")
    with_comma = (
        F.when(text.contains(","), text)
        .when(is_city_only, F.concat(F.lit(","), text))
        .otherwise(F.regexp_replace(text, _STREET_THEN_CITY, "$1,$2"))
    )
    last_segment = F.when(text.contains(","), F.substring_index(text, ",", -1))
    middle_segments = F.regexp_extract(text, ",(.*),", 1)
    first_word = F.substring_index(city, " ", 1)
    remaining_words = F.substr(city, F.length(first_word) + 1)
    return (
        rows.withColumn("text", with_comma)
        .withColumn("city", null_if_empty(last_segment))
        .withColumn(
            "remainder",
            null_if_empty(F.replace(middle_segments, F.lit(","), F.lit(", "))),
        )
        .withColumn("text", F.substring_index(text, ",", 1))
        .withColumn(
            "lacked_comma", F.col("lacked_comma") & city.isNotNull() & (text != "")
        )
        .withColumn("city", F.concat(_abbreviate(first_word, TITLES), remaining_words))
    )


def _extract_street(rows: DataFrame) -> DataFrame:
    parts = F.split(F.regexp_replace("text", _STREET, "$1,$2,$3,$4,$5,$6"), ",")
    house_number, direction, title, name, street_type, quadrant = (
        null_if_empty(F.get("parts", index)) for index in range(6)
    )
    columns = {
        "house_number": house_number,
        "direction": _abbreviate(direction, DIRECTIONS),
        "title": _abbreviate(title, TITLES),
        "name": name,
        "street_type": _abbreviate(street_type, STREET_TYPES),
        "quadrant": _abbreviate(quadrant, DIRECTIONS),
    }
    return rows.withColumn("parts", parts).withColumns(columns).drop("parts", "text")


def _normalize_commas(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, " ?,[ ,]*", ","), F.lit(" ,"))


def _abbreviate(word: Column, words: Mapping[str, str]) -> Column:
    return F.coalesce(F.try_element_at(_as_map(words), word), word)


def _as_map(words: Mapping[str, str]) -> Column:
    return F.str_to_map(
        F.lit(",".join(f"{word}:{abbr}" for word, abbr in words.items()))
    )
