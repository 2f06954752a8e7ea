"""Declared schemas, age bands and the zone seed lists.

Every input is read under an explicit ``StructType`` so that a file with a
drifting schema fails loudly instead of silently producing nulls, and so
that Catalyst knows the column types without sampling files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Long-form estimates: one value per settlement, ward, source, gender and age group.
ESTIMATES = T.StructType(
    [
        T.StructField("global_id", T.StringType()),
        T.StructField("ward_code", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age_group_to", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SETTLEMENT_AREAS = T.StructType(
    [
        T.StructField("global_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ward_code", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("geom", T.BinaryType()),
    ]
)

BOUNDARIES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("state_code", T.StringType()),
    ]
)

WARDS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lga_code", T.StringType()),
        T.StructField("geom", T.BinaryType()),
    ]
)

LGAS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("geom", T.BinaryType()),
    ]
)

STATES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("geom", T.BinaryType()),
    ]
)

ZONES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

ZONE_STATES = T.StructType(
    [
        T.StructField("zone_code", T.StringType()),
        T.StructField("state_code", T.StringType()),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "pop_estimates": ESTIMATES,
    "settlement_areas": SETTLEMENT_AREAS,
    "boundaries": BOUNDARIES,
    "wards": WARDS,
    "local_government_areas": LGAS,
    "states": STATES,
    "zones": ZONES,
    "zone_states": ZONE_STATES,
}

# Age bands of the pivot: (output column, lowest and highest age_group_to that
# falls in it).  The first band takes every age group ending at 4 or below;
# every other band takes exactly one age_group_to value.
AGE_BANDS: list[tuple[str, int | None, int]] = [
    ("pop1_4", None, 4),
    ("pop5_9", 9, 9),
    ("pop10_14", 14, 14),
    ("pop15_19", 19, 19),
    ("pop20_24", 24, 24),
    ("pop25_29", 29, 29),
    ("pop30_34", 34, 34),
    ("pop35_39", 39, 39),
    ("pop40_44", 44, 44),
    ("pop45_49", 49, 49),
    ("pop50_54", 54, 54),
    ("pop55_59", 59, 59),
    ("pop60_64", 64, 64),
    ("pop65_69", 69, 69),
    ("pop70_74", 74, 74),
    ("pop75_100", 100, 100),
]

BAND_COLUMNS: list[str] = [name for name, _, _ in AGE_BANDS]

# The 17 measures carried through every level: 16 bands and the total.
MEASURES: list[str] = BAND_COLUMNS + ["pop_total"]

# Group key of the settlement pivot.
PIVOT_KEYS: list[str] = ["global_id", "ward_code", "source", "gender", "settlement_name"]

# Standard zone list: code and name, in the order the job creates them.
ZONE_SEED: list[tuple[str, str]] = [
    ("NE", "North East"),
    ("NW", "North West"),
    ("NC", "North Central"),
    ("SE", "South East"),
    ("SW", "South West"),
    ("SS", "South South"),
]

# Standard zone-to-state pairs (37): zone code, then its state codes in order.
ZONE_STATE_SEED: list[tuple[str, list[str]]] = [
    ("NE", ["AD", "BA", "BR", "GO", "TA", "YO"]),
    ("NW", ["JI", "KD", "KN", "KT", "KB", "SO", "ZA"]),
    ("NC", ["BE", "KO", "KW", "NA", "NI", "PL", "FC"]),
    ("SE", ["AB", "AN", "EB", "EN", "IM"]),
    ("SW", ["EK", "LA", "OG", "ON", "OS", "OY"]),
    ("SS", ["RI", "CR", "BY", "DE", "ED", "AK"]),
]

# Row counts the stored lookups must have; any other count triggers a reseed.
ZONE_COUNT = 6
ZONE_STATE_COUNT = 37

# Order in which the zone tables are built.
ZONE_BUILD_ORDER: list[str] = ["NE", "NC", "NW", "SW", "SE", "SS"]

# Level suffixes of the per-zone table names.
LEVEL_SUFFIXES: dict[str, str] = {
    "settlement": "_pop_settlement",
    "ward": "_pop_wards",
    "lga": "_pop_lga",
    "state": "_pop_state",
}

# Source labels of the adjusted estimates.
ADJUSTED_SOURCES: list[str] = ["WorldPop ORNL / Adjusted", "CDC Adjusted"]

# Natural key of one delivered estimate.
ESTIMATE_KEY: list[str] = ["global_id", "ward_code", "source", "gender", "age_group_to"]


def pivot_schema() -> T.StructType:
    """Schema of the settlement pivot: keys, 16 int bands, bigint total."""
    fields = [T.StructField(k, T.StringType()) for k in PIVOT_KEYS]
    fields += [T.StructField(b, T.IntegerType()) for b in BAND_COLUMNS]
    fields.append(T.StructField("pop_total", T.LongType()))
    return T.StructType(fields)


def level_schema(level: str) -> T.StructType:
    """Schema of a zone level: ``settlement``, ``ward``, ``lga`` or ``state``."""
    zone = [T.StructField("zone_code", T.StringType())]
    if level == "settlement":
        return T.StructType(
            zone + pivot_schema().fields + [T.StructField("category", T.StringType()), T.StructField("geom", T.BinaryType())]
        )
    heads = {
        "ward": ["ward_code", "ward_name", "lga_code"],
        "lga": ["lga_code", "lga_name", "state_code"],
        "state": ["state_code", "state_name"],
    }[level]
    fields = zone + [T.StructField(c, T.StringType()) for c in heads + ["gender"]]
    fields += [T.StructField(m, T.LongType()) for m in MEASURES]
    fields.append(T.StructField("geom", T.BinaryType()))
    return T.StructType(fields)
