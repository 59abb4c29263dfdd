"""Column names, types and coded values of the crash record tables.

The record system ships seven files. Column names are upper case, coded values are labels
(not numbers), and placeholders such as ``NA`` or ``UNKNOWN`` are real strings, distinct
from NULL. Everything here is plain data shared by the readers and the analyses.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Every record table, in the order the batch report loads them.
RECORD_TABLES = ("units", "primaryperson", "charges", "damages", "endorses", "restricts")
# The record tables plus the crash file, which holds one row per crash.
ALL_TABLES = ("crashes",) + RECORD_TABLES
# Tables whose whole-row duplicates the analyses remove before use.
DEDUPLICATED_TABLES = ("units", "charges", "damages")

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

# Known columns and their types, per table. Unknown columns read from raw files stay strings.
_LONG, _INT, _STR, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()

TABLE_COLUMNS: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "crashes": (
        ("CRASH_ID", _LONG), ("CRASH_TS", _TS), ("RPT_TS", _TS), ("CRASH_SEV_ID", _STR),
        ("RPT_CNTY_ID", _STR), ("RPT_CITY_ID", _STR), ("CRASH_SPEED_LIMIT", _INT),
        ("WTHR_COND_ID", _STR), ("LIGHT_COND_ID", _STR),
    ),
    "units": (
        ("CRASH_ID", _LONG), ("UNIT_NBR", _INT), ("UNIT_DESC_ID", _STR), ("VEH_PARKED_FL", _STR),
        ("VEH_LIC_STATE_ID", _STR), ("VIN", _STR), ("VEH_MOD_YEAR", _INT), ("VEH_COLOR_ID", _STR),
        ("VEH_MAKE_ID", _STR), ("VEH_MOD_ID", _STR), ("VEH_BODY_STYL_ID", _STR),
        ("FIN_RESP_TYPE_ID", _STR), ("VEH_DMAG_AREA_1_ID", _STR), ("VEH_DMAG_SCL_1_ID", _STR),
        ("VEH_DMAG_SCL_2_ID", _STR), ("VEH_TRVL_DIR_ID", _STR), ("CONTRIB_FACTR_1_ID", _STR),
        ("CONTRIB_FACTR_2_ID", _STR), ("CONTRIB_FACTR_P1_ID", _STR), ("TOT_INJRY_CNT", _INT),
        ("DEATH_CNT", _INT),
    ),
    "primaryperson": (
        ("CRASH_ID", _LONG), ("UNIT_NBR", _INT), ("PRSN_NBR", _INT), ("PRSN_TYPE_ID", _STR),
        ("PRSN_INJRY_SEV_ID", _STR), ("PRSN_AGE", _INT), ("PRSN_ETHNICITY_ID", _STR),
        ("PRSN_GNDR_ID", _STR), ("PRSN_EJCT_ID", _STR), ("PRSN_REST_ID", _STR),
        ("PRSN_HELMET_ID", _STR), ("PRSN_ALC_RSLT_ID", _STR), ("TOT_INJRY_CNT", _INT),
        ("DEATH_CNT", _INT), ("DRVR_LIC_TYPE_ID", _STR), ("DRVR_LIC_STATE_ID", _STR),
        ("DRVR_LIC_CLS_ID", _STR), ("DRVR_ZIP", _STR),
    ),
    "charges": (
        ("CRASH_ID", _LONG), ("UNIT_NBR", _INT), ("PRSN_NBR", _INT), ("CHARGE", _STR),
        ("CITATION_NBR", _STR),
    ),
    "damages": (("CRASH_ID", _LONG), ("DAMAGED_PROPERTY", _STR)),
    "endorses": (("CRASH_ID", _LONG), ("UNIT_NBR", _INT), ("DRVR_LIC_ENDORS_ID", _STR)),
    "restricts": (("CRASH_ID", _LONG), ("UNIT_NBR", _INT), ("DRVR_LIC_RESTRIC_ID", _STR)),
}

# Typed columns recognised by name in any table read from text files.
KNOWN_TYPES: dict[str, T.DataType] = {
    name: dtype for cols in TABLE_COLUMNS.values() for name, dtype in cols if dtype != _STR
}


def table_schema(table: str) -> T.StructType:
    """The declared schema of a record table, all columns nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in TABLE_COLUMNS[table]])


# Filter literals of the eight analyses. They are matched exactly: case, inner spaces and
# trailing spaces all count, so each list is kept verbatim.

# Analysis 4: vehicle makes that are placeholders, not makes (one space before the bracket).
NON_MAKES = ("NA", "REQUIRES INTERPRETATION", "OTHER (EXPLAIN IN NARRATIVE)")
# Analysis 5: body styles left out (two spaces before the bracket, as the project spells it).
NON_BODY_STYLES = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
# Analysis 5: ethnicity values left out.
NON_ETHNICITIES = ("NA", "UNKNOWN", "OTHER")
# Analysis 6: driver ZIP placeholders left out.
NON_ZIPS = ("NONE", "UNKNOWN")
# Analysis 7: damage-scale labels counted as level 5 or more (the top level in mixed case).
SEVERE_DAMAGE_LEVELS = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 Highest")
# Analysis 7: the insurance-proof value meaning "no proof".
UNINSURED = ("NA",)
# Analysis 8: licence types that do not count as a licensed driver.
UNLICENSED_TYPES = ("NA", "UNKNOWN", "OTHER", "UNLICENSED")

# Substrings the analyses search for, case-sensitively.
MOTORCYCLE_TEXT = "MOTORCYCLE"
ALCOHOL_TEXT = "ALCOHOL"
SPEED_TEXT = "SPEED"
# Contributing-factor columns of a unit searched for alcohol.
FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")
# Damage-scale columns of a unit.
DAMAGE_SCALE_COLUMNS = ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")

FEMALE = "FEMALE"
MALE = "MALE"
KILLED_SEVERITY = "K - KILLED"
NO_PROPERTY = "NONE"

# Placeholder spellings profiled as "missing" after trimming and upper-casing.
PLACEHOLDER_VALUES = ("NA", "N/A", "UNKNOWN", "NOT REPORTED", "NONE")

# Labels that an analysis compares with a whole coded column, per column.
COMPARED_LABELS: dict[str, tuple[str, ...]] = {
    "PRSN_GNDR_ID": (MALE, FEMALE),
    "VEH_MAKE_ID": NON_MAKES,
    "VEH_BODY_STYL_ID": NON_BODY_STYLES,
    "PRSN_ETHNICITY_ID": NON_ETHNICITIES,
    "VEH_DMAG_SCL_1_ID": SEVERE_DAMAGE_LEVELS,
    "VEH_DMAG_SCL_2_ID": SEVERE_DAMAGE_LEVELS,
    "FIN_RESP_TYPE_ID": UNINSURED,
    "DRVR_LIC_TYPE_ID": UNLICENSED_TYPES,
}
