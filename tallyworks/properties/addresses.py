"""Standardize manually entered property and owner addresses to a canonical form.

Each address is first parsed independently with regular expressions. Misspelled or missing
components are then corrected from other records, so no gazetteer is needed. Corrections are
computed on the distinct streets, and only the changed records are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import null_if_empty
from tallyworks.operators.groups import SaltedGroups, join_null_safe, disable_broadcast
from tallyworks.operators.spelling import with_spelling_corrections, with_ngram_support
from tallyworks.properties.address_parts import nearest_street_types, parse_addresses
from tallyworks.sources.workspace import materialize

ADDRESS_KEY = ["unique_id", "address_kind"]
STREET_GROUPS = SaltedGroups(["name", "street_type", "city"], spread_by=["unique_id"])
HOUSE_GROUPS = SaltedGroups(["parcel_id", "house_number"], spread_by=["unique_id"])
MAX_PARCEL_EDIT_DISTANCE = 2


def standardize_addresses(sales: DataFrame) -> DataFrame:
    """Return canonical components, one row per sale and non-null `property` or `owner` address.

    Components are uppercase, use postal abbreviations, and are null when unknown. `remainder` holds
    any other text between the street and city, such as `BLDG 2`, and `remarks` holds quoted or
    parenthesized text other than a unit. `canonical_address` concatenates the components through
    the city, so it is the same for a location whether it is a property or an owner address.
    `repairs` lists the corrections applied beyond formatting: `comma`, `street` and `city`.
    """
    parsed = materialize(parse_addresses(sales), "parsed-addresses")
    corrected = STREET_GROUPS.attach(
        disable_broadcast(parsed), _correct_street_spellings(parsed)
    ).select(
        *ADDRESS_KEY,
        *HOUSE_GROUPS.keys,
        "familiarity",
        F.xxhash64(_format_street("name", "street_type"), "city").alias("as_typed"),
        _format_street("new_name", "new_type").alias("street"),
        F.col("new_city").alias("city"),
    )
    changes = (
        _reconcile_parcel_addresses(materialize(corrected, "streets"))
        .filter(F.col("as_typed") != F.xxhash64("street", "city"))
        .select(*ADDRESS_KEY, F.struct("street", "city").alias("new"))
    )

    original_street = _format_street("name", "street_type")
    street = F.coalesce("new.street", original_street)
    city = F.coalesce("new.city", "city")
    repairs = F.concat_ws(
        ",",
        F.when(F.col("lacked_comma"), "comma"),
        F.when(street != original_street, "street"),
        F.when(~city.eqNullSafe(F.col("city")), "city"),
    )
    address_line = _concat_or_null(
        " ", "house_number", street, F.concat(F.lit("UNIT "), "unit")
    )
    return parsed.join(changes, ADDRESS_KEY, "left").select(
        *ADDRESS_KEY,
        "raw_address",
        "house_number",
        street.alias("street"),
        "unit",
        "remainder",
        city.alias("city"),
        "state",
        "postal_code",
        "remarks",
        _concat_or_null(", ", address_line, "remainder", city).alias(
            "canonical_address"
        ),
        null_if_empty(repairs).alias("repairs"),
    )


def _correct_street_spellings(parsed: DataFrame) -> DataFrame:
    """Return each distinct input street with `new_name`, `new_type`, `new_city` and `familiarity`.

    Support counts distinct parcels rather than records, so a typo copied onto many deeds is not
    mistaken for a valid name. Names are only compared within the same street type and city.
    """
    parcel_key = F.nvl2("parcel_id", F.xxhash64("parcel_id"), "unique_id")
    raw_streets = materialize(
        STREET_GROUPS.aggregate(parsed, support=F.count_distinct(parcel_key)),
        "spellings",
    )
    streets = _correct_spelling(raw_streets, "city", "new_city").drop("familiarity")
    streets = materialize(_with_street_types(streets), "spellings")
    return _correct_spelling(streets, "stem", "new_name", "new_type", "new_city")


def _correct_spelling(
    streets: DataFrame, input_col: str, output_col: str, *group_cols: str
) -> DataFrame:
    word_support = streets.groupBy(*group_cols, F.col(input_col).alias("word")).agg(
        F.sum("support").alias("support")
    )
    vocabulary = materialize(with_ngram_support(word_support), "vocabulary")
    corrections = (
        with_spelling_corrections(vocabulary, group_cols)
        .drop("support")
        .withColumnRenamed("word", input_col)
    )
    joined = join_null_safe(streets, corrections, [*group_cols, input_col], "left")
    return joined.withColumn(output_col, F.coalesce("repaired", input_col)).drop(
        "repaired"
    )


def _with_street_types(streets: DataFrame) -> DataFrame:
    """Add `stem` and `new_type`, correcting a misspelled street type at the end of the name.

    `MAIN STRET` becomes `MAIN` and `ST` if `MAIN ST` has at least as much support in that city.
    """
    name = F.col("name")
    last_word = F.substring_index("name", " ", -1)
    stem = F.left(name, F.length(name) - F.length(last_word) - 1)
    missing_type = streets.filter(F.col("street_type").isNull() & name.contains(" "))
    candidates = missing_type.select(
        *STREET_GROUPS.keys,
        "new_city",
        "support",
        stem.alias("stem"),
        F.explode(nearest_street_types(last_word)).alias("meant"),
    )
    known_streets = streets.select(
        "new_city",
        name.alias("stem"),
        F.col("street_type").alias("meant"),
        F.col("support").alias("rival"),
    )
    inferred_types = (
        join_null_safe(
            disable_broadcast(candidates),
            known_streets,
            ["new_city", "stem", "meant"],
            "inner",
        )
        .filter("rival >= support")
        .groupBy(*STREET_GROUPS.keys)
        .agg(F.max(F.struct("rival", "meant"))["meant"].alias("meant"))
    )
    return join_null_safe(
        streets, inferred_types, STREET_GROUPS.keys, "left"
    ).withColumns(
        {
            "stem": F.when(F.col("meant").isNull(), name).otherwise(stem),
            "new_type": F.coalesce("street_type", "meant"),
        }
    )


def _reconcile_parcel_addresses(addresses: DataFrame) -> DataFrame:
    """Unify near-identical streets and fill their missing cities per parcel and house number.

    The preferred street is the one with the highest `familiarity`, then the most records.
    """
    complete_addresses = addresses.dropna(subset=[*HOUSE_GROUPS.keys, "street"])
    priority = F.struct("familiarity", "count", "street", "city")
    preferred_streets = (
        complete_addresses.groupBy(*HOUSE_GROUPS.keys, "familiarity", "street", "city")
        .count()
        .groupBy(*HOUSE_GROUPS.keys)
        .agg(
            F.max(priority)["street"].alias("usual_street"),
            F.max(F.when(F.col("city").isNotNull(), priority)).alias("located"),
            F.count("*").alias("versions"),
        )
        .filter("versions > 1")
    )

    def is_fuzzy_match(street_col: str) -> Column:
        return F.levenshtein("street", street_col, MAX_PARCEL_EDIT_DISTANCE) >= 0

    street = F.when(is_fuzzy_match("usual_street"), F.col("usual_street")).otherwise(
        F.col("street")
    )
    city = F.coalesce(
        "city", F.when(is_fuzzy_match("located.street"), F.col("located.city"))
    )
    conflicts = HOUSE_GROUPS.aggregate(addresses).join(
        disable_broadcast(preferred_streets), list(HOUSE_GROUPS.keys)
    )
    return HOUSE_GROUPS.attach(addresses, conflicts, "left").withColumns(
        {"street": street, "city": city}
    )


def _format_street(name_col: str, type_col: str) -> Column:
    return _concat_or_null(" ", "direction", "title", name_col, type_col, "quadrant")


def _concat_or_null(separator: str, *parts: Column | str) -> Column:
    return null_if_empty(F.concat_ws(separator, *parts))
