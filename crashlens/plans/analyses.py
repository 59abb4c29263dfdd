"""The eight crash analyses, their reported figures and the full distributions behind them.

Each analysis is a pure function from DataFrames to a lazy DataFrame: building it runs no
Spark job, and one action runs it. Filter literals default to the record system's values
(see :mod:`crashlens.schema`) and can be overridden. Ties in every top-k are broken by the
key ascending with NULL last, so results are deterministic.

Analyses that read persons and units together count person-unit pairs (every person row
paired with every distinct unit row of the same CRASH_ID and UNIT_NBR). They never build
those pairs: :mod:`crashlens.operators.pairs` reduces each side per key first, so a unit
key with many persons, versions or charges costs no more than its reduced row.

The counts behind an answer can be taken once for many states of the unit table: ``per`` names
further unit columns to count by, and the answers accept such counts, added up, in place of their own.

Each ``run_*`` function takes a session and a folder of ``<table>.parquet`` files.
The ``*_SQL`` constants state the same results in plain SQL over the raw tables, as an
independent check of the DataFrame plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.functions.derived import casualties
from crashlens.functions.predicates import any_contains, any_in, not_in_values
from crashlens.operators.pairs import count_pairs, count_triples
from crashlens.operators.ranking import (by_measure, consecutive_positions, dense_rank_within,
                                         rank_slice, top_k)
from crashlens.plans.materialize import write_table
from crashlens.schema import (ALCOHOL_TEXT, DAMAGE_SCALE_COLUMNS, FACTOR_COLUMNS, FEMALE, MALE,
                              MOTORCYCLE_TEXT, NO_PROPERTY, NON_BODY_STYLES, NON_ETHNICITIES,
                              NON_MAKES, NON_ZIPS, SEVERE_DAMAGE_LEVELS, SPEED_TEXT, UNINSURED,
                              UNIT_KEY, UNLICENSED_TYPES)
from crashlens.sources.tables import CrashTables

KEY = list(UNIT_KEY)


# Analysis 1 -----------------------------------------------------------------------------

def male_fatalities(persons: DataFrame) -> DataFrame:
    """Person rows of males with exactly one death, all columns, repeats kept."""
    return persons.where((F.col("PRSN_GNDR_ID") == MALE) & (F.col("DEATH_CNT") == 1))


def male_fatality_count(persons: DataFrame) -> DataFrame:
    """One row: the number of rows :func:`male_fatalities` returns."""
    return male_fatalities(persons).agg(F.count(F.lit(1)).alias("person_count"))


MALE_FATALITIES_SQL = """
SELECT * FROM primaryperson WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1
"""

MALE_FATALITY_COUNT_SQL = """
SELECT COUNT(*) AS person_count FROM primaryperson WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1
"""


# Analysis 2 -----------------------------------------------------------------------------

def two_wheeler_units(units_distinct: DataFrame, text: str = MOTORCYCLE_TEXT) -> DataFrame:
    """Distinct unit rows whose body style contains 'MOTORCYCLE' (case-sensitive)."""
    return units_distinct.where(F.col("VEH_BODY_STYL_ID").contains(text))


def two_wheeler_count(units_distinct: DataFrame, text: str = MOTORCYCLE_TEXT) -> DataFrame:
    """One row: the number of distinct motorcycle unit rows."""
    return two_wheeler_units(units_distinct, text).agg(F.count(F.lit(1)).alias("unit_count"))


TWO_WHEELER_UNITS_SQL = """
SELECT DISTINCT * FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
"""

TWO_WHEELER_COUNT_SQL = """
SELECT COUNT(*) AS unit_count
FROM (SELECT DISTINCT * FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%')
"""


# Analysis 3 -----------------------------------------------------------------------------

def female_persons_by_licence_state(persons: DataFrame) -> DataFrame:
    """Female person rows per driver licence state (exact text, NULL one group)."""
    return (persons.where(F.col("PRSN_GNDR_ID") == FEMALE)
                   .groupBy("DRVR_LIC_STATE_ID")
                   .agg(F.count(F.lit(1)).alias("person_count")))


def top_state_female(persons: DataFrame) -> DataFrame:
    """The licence state with the most female person rows; no row when there is none."""
    counts = (female_persons_by_licence_state(persons)
              .withColumnRenamed("person_count", "ACCIDENT_COUNT"))
    return top_k(counts, "ACCIDENT_COUNT", "DRVR_LIC_STATE_ID", 1)


FEMALE_PERSONS_BY_LICENCE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS person_count
FROM primaryperson WHERE PRSN_GNDR_ID = 'FEMALE' GROUP BY 1
"""

TOP_STATE_FEMALE_SQL = """
SELECT DRVR_LIC_STATE_ID, COUNT(*) AS ACCIDENT_COUNT
FROM primaryperson WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 1
"""


# Analysis 4 -----------------------------------------------------------------------------

# Unit columns that casualties per make are computed from.
CASUALTY_COLUMNS = ("VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT")


def casualty_totals_by_make(units_distinct: DataFrame, non_makes=NON_MAKES, per: Sequence[str] = ()) -> DataFrame:
    """Injuries plus deaths per make over distinct units; NULL when no row has both counts."""
    return (units_distinct.where(not_in_values("VEH_MAKE_ID", non_makes))
                          .groupBy("VEH_MAKE_ID", *per)
                          .agg(F.sum(casualties()).cast("bigint").alias("TOT_INJRY_DEATH")))


def makes_by_casualties(units_distinct: DataFrame, first: int = 5, last: int = 15,
                        non_makes=NON_MAKES, totals: DataFrame | None = None) -> DataFrame:
    """Makes at positions ``first`` to ``last`` by injuries plus deaths (5th to 15th)."""
    totals = totals if totals is not None else casualty_totals_by_make(units_distinct, non_makes)
    return rank_slice(totals, "TOT_INJRY_DEATH", "VEH_MAKE_ID", first, last)


def casualty_rank_by_make(units_distinct: DataFrame, non_makes=NON_MAKES) -> DataFrame:
    """Every make with its total and its 1-based position in the Analysis 4 order."""
    totals = casualty_totals_by_make(units_distinct, non_makes)
    return consecutive_positions(totals, by_measure("TOT_INJRY_DEATH", "VEH_MAKE_ID"))


_CASUALTY_TOTALS = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_MAKE_ID, CAST(SUM(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOT_INJRY_DEATH
FROM u
WHERE VEH_MAKE_ID NOT IN ('NA', 'REQUIRES INTERPRETATION', 'OTHER (EXPLAIN IN NARRATIVE)')
GROUP BY 1
"""

MAKES_BY_CASUALTIES_SQL = f"""
SELECT * FROM ({_CASUALTY_TOTALS})
ORDER BY TOT_INJRY_DEATH DESC NULLS LAST, VEH_MAKE_ID LIMIT 11 OFFSET 4
"""

CASUALTY_RANK_BY_MAKE_SQL = f"""
SELECT VEH_MAKE_ID, TOT_INJRY_DEATH,
       CAST(ROW_NUMBER() OVER (ORDER BY TOT_INJRY_DEATH DESC NULLS LAST, VEH_MAKE_ID) AS INTEGER)
         AS position
FROM ({_CASUALTY_TOTALS})
"""


# Analysis 5 -----------------------------------------------------------------------------

def ethnicity_counts_by_body_style(persons: DataFrame, units_distinct: DataFrame,
                                   non_styles=NON_BODY_STYLES,
                                   non_ethnicities=NON_ETHNICITIES) -> DataFrame:
    """Person-unit pairs per (body style, ethnicity) with the dense rank inside the style."""
    counts = ethnicity_pair_counts(persons, units_distinct, non_styles, non_ethnicities)
    return rank_ethnicities(counts)


def ethnicity_pair_counts(persons: DataFrame, units_distinct: DataFrame,
                          non_styles=NON_BODY_STYLES,
                          non_ethnicities=NON_ETHNICITIES, per: Sequence[str] = ()) -> DataFrame:
    """Person-unit pairs per (body style, ethnicity), placeholders left out."""
    people = persons.where(not_in_values("PRSN_ETHNICITY_ID", non_ethnicities))
    vehicles = units_distinct.where(not_in_values("VEH_BODY_STYL_ID", non_styles))
    counts = count_pairs(people, vehicles, KEY, left_by=["PRSN_ETHNICITY_ID"],
                         right_by=["VEH_BODY_STYL_ID", *per], name="pair_count")
    return counts.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", *per, "pair_count")


def rank_ethnicities(counts: DataFrame) -> DataFrame:
    """Dense rank of each (body style, ethnicity) pair count within its style."""
    ranked = dense_rank_within(counts, "VEH_BODY_STYL_ID", "pair_count", "style_rank")
    return ranked.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "pair_count",
                         F.col("style_rank").cast("int").alias("style_rank"))


def leading_ethnicities(counts: DataFrame) -> DataFrame:
    """Every ethnicity with its style's highest pair count, sorted by style and ethnicity."""
    return (rank_ethnicities(counts).where(F.col("style_rank") == 1)
            .select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
            .orderBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"))


def top_ethnicity_by_body_style(persons: DataFrame, units_distinct: DataFrame,
                                non_styles=NON_BODY_STYLES,
                                non_ethnicities=NON_ETHNICITIES, counts: DataFrame | None = None) -> DataFrame:
    """For each body style every ethnicity with the style's highest pair count, sorted."""
    return leading_ethnicities(counts if counts is not None else
                               ethnicity_pair_counts(persons, units_distinct, non_styles, non_ethnicities))


ETHNICITY_COUNTS_BY_BODY_STYLE_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
counts AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, COUNT(*) AS pair_count
  FROM primaryperson p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER')
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, pair_count,
       CAST(DENSE_RANK() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY pair_count DESC) AS INTEGER)
         AS style_rank
FROM counts
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM ({ETHNICITY_COUNTS_BY_BODY_STYLE_SQL})
WHERE style_rank = 1 ORDER BY 1, 2
"""


# Analysis 6 -----------------------------------------------------------------------------

def alcohol_units(units_distinct: DataFrame, text: str = ALCOHOL_TEXT) -> DataFrame:
    """Distinct unit rows with a contributing factor naming alcohol (case-sensitive)."""
    return units_distinct.where(any_contains(FACTOR_COLUMNS, text))


def alcohol_pairs_by_zip(persons: DataFrame, units_distinct: DataFrame,
                         non_zips=NON_ZIPS, per: Sequence[str] = ()) -> DataFrame:
    """Alcohol-factor person-unit pairs per driver ZIP (exact text), for every ZIP."""
    people = persons.where(not_in_values("DRVR_ZIP", non_zips))
    counts = count_pairs(people, alcohol_units(units_distinct), KEY,
                         left_by=["DRVR_ZIP"], right_by=per, name="CRASH_COUNT")
    return counts.select("DRVR_ZIP", *per, "CRASH_COUNT")


def top_alcohol_zips(persons: DataFrame, units_distinct: DataFrame, k: int = 5,
                     non_zips=NON_ZIPS, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` driver ZIPs with most alcohol-factor person-unit pairs."""
    counts = counts if counts is not None else alcohol_pairs_by_zip(persons, units_distinct, non_zips)
    return top_k(counts, "CRASH_COUNT", "DRVR_ZIP", k)


ALCOHOL_PAIRS_BY_ZIP_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT p.DRVR_ZIP, COUNT(*) AS CRASH_COUNT
FROM primaryperson p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%'
       OR u.CONTRIB_FACTR_P1_ID LIKE '%ALCOHOL%')
  AND p.DRVR_ZIP NOT IN ('NONE', 'UNKNOWN')
GROUP BY 1
"""

TOP_ALCOHOL_ZIPS_SQL = f"""
SELECT * FROM ({ALCOHOL_PAIRS_BY_ZIP_SQL}) ORDER BY CRASH_COUNT DESC, DRVR_ZIP LIMIT 5
"""


# Analysis 7 -----------------------------------------------------------------------------

def insured_severe_no_property(units: DataFrame, damages: DataFrame,
                               damage_levels=SEVERE_DAMAGE_LEVELS,
                               no_property: str = NO_PROPERTY, per: Sequence[str] = ()) -> DataFrame:
    """Crash ids with a 'NONE' property entry and an insured unit damaged at level 5 or more.

    Both sides are reduced to distinct crash ids before they meet, so repeats, a crash with
    many units and the pairing of every unit with every damage row all cost nothing.
    """
    severe = (units.where(not_in_values("FIN_RESP_TYPE_ID", UNINSURED)
                          & any_in(DAMAGE_SCALE_COLUMNS, damage_levels))
                   .select("CRASH_ID", *per).distinct())
    bare = damages.where(F.col("DAMAGED_PROPERTY") == no_property).select("CRASH_ID").distinct()
    return severe.join(bare, "CRASH_ID", "inner")


def insured_severe_no_property_count(units: DataFrame, damages: DataFrame,
                                     damage_levels=SEVERE_DAMAGE_LEVELS) -> DataFrame:
    """One row: the number of crashes :func:`insured_severe_no_property` returns."""
    return (insured_severe_no_property(units, damages, damage_levels)
            .agg(F.count(F.lit(1)).alias("crash_count")))


INSURED_SEVERE_NO_PROPERTY_SQL = """
SELECT DISTINCT u.CRASH_ID
FROM units u JOIN damages d ON u.CRASH_ID = d.CRASH_ID
WHERE d.DAMAGED_PROPERTY = 'NONE' AND u.FIN_RESP_TYPE_ID <> 'NA'
  AND (u.VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 Highest')
       OR u.VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 Highest'))
"""

INSURED_SEVERE_NO_PROPERTY_COUNT_SQL = f"""
SELECT COUNT(*) AS crash_count FROM ({INSURED_SEVERE_NO_PROPERTY_SQL})
"""


# Analysis 8 -----------------------------------------------------------------------------

def top_values(units_distinct: DataFrame, column: str, n: int, number: str | None = None) -> DataFrame:
    """The ``n`` values of ``column`` on most distinct unit rows (NULL competes), with counts.

    Where a row stands for several units, ``number`` names the column that says how many."""
    count = F.sum(number) if number else F.count(F.lit(1))
    return top_k(units_distinct.groupBy(column).agg(count.alias("unit_count")), "unit_count", column, n)


def top_vehicle_colors(units_distinct: DataFrame, n: int = 5, number: str | None = None) -> DataFrame:
    """Colours with the most distinct unit rows: the colour list of Analysis 8."""
    return top_values(units_distinct, "VEH_COLOR_ID", n, number)


def top_vehicle_states(units_distinct: DataFrame, n: int = 25, number: str | None = None) -> DataFrame:
    """Plate states with the most distinct unit rows: the state list of Analysis 8."""
    return top_values(units_distinct, "VEH_LIC_STATE_ID", n, number)


def restrict_to(df: DataFrame, allowed: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is a non-NULL member of ``allowed[column]``.

    ``allowed`` is a top-n list, so its size is bounded by n whatever the input size, and it
    is broadcast; the semi join never shuffles the large side.
    """
    return df.join(F.broadcast(allowed.select(column)), column, "left_semi").select(*df.columns)


def speeding_charges_by_make(persons: DataFrame, units_distinct: DataFrame,
                             charges_distinct: DataFrame, colors: DataFrame | None = None,
                             states: DataFrame | None = None, top_colors: int = 5,
                             top_states: int = 25, cells: DataFrame | None = None) -> DataFrame:
    """Person-unit-charge rows per make under Analysis 8's filters, for every make.

    Charges join per unit, not per person, so a unit contributes its qualifying persons
    times its speeding charges. ``colors``/``states`` override the top lists (they must be
    bounded lists, as they are broadcast). ``cells`` are :func:`speeding_rows` of the same
    tables by make, colour and state, if they are counted already.
    """
    colors = colors if colors is not None else top_vehicle_colors(units_distinct, top_colors)
    states = states if states is not None else top_vehicle_states(units_distinct, top_states)
    vehicles = restrict_to(restrict_to(units_distinct if cells is None else cells, colors, "VEH_COLOR_ID"),
                           states, "VEH_LIC_STATE_ID")
    if cells is not None:
        return vehicles.groupBy("VEH_MAKE_ID").agg(F.sum("COUNT").alias("COUNT"))
    counts = speeding_rows(persons, vehicles, charges_distinct, ["VEH_MAKE_ID"])
    return counts.select("VEH_MAKE_ID", "COUNT")


def speeding_rows(persons: DataFrame, vehicles: DataFrame, charges_distinct: DataFrame,
                  by: list[str]) -> DataFrame:
    """Licensed-person x unit x speeding-charge rows, counted per unit columns ``by``."""
    drivers = persons.where(not_in_values("DRVR_LIC_TYPE_ID", UNLICENSED_TYPES))
    speeding = charges_distinct.where(F.col("CHARGE").contains(SPEED_TEXT))
    return count_triples(vehicles, drivers, speeding, KEY, by, name="COUNT")


def speeding_driver_charges(persons: DataFrame, units_distinct: DataFrame,
                            charges_distinct: DataFrame) -> DataFrame:
    """Every licensed driver with every speeding charge of their unit, for follow-up letters and audits.

    These are the person-unit-charge rows that :func:`speeding_charges_by_make` counts, before
    its colour and state limits. Charges join per unit; ``CHARGED_PRSN_NBR`` names the person
    charged. All sides are cut to their columns and filtered before the joins on the unit key.
    """
    drivers = (persons.where(not_in_values("DRVR_LIC_TYPE_ID", UNLICENSED_TYPES))
                      .select(*KEY, "PRSN_NBR", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP"))
    vehicles = units_distinct.select(*KEY, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    speeding = (charges_distinct.where(F.col("CHARGE").contains(SPEED_TEXT))
                .select(*KEY, F.col("PRSN_NBR").alias("CHARGED_PRSN_NBR"), "CHARGE", "CITATION_NBR"))
    return (drivers.join(speeding, KEY).join(vehicles, KEY)
                   .select(*KEY, "PRSN_NBR", "CHARGED_PRSN_NBR", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
                           "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID", "CHARGE", "CITATION_NBR"))


def charge_text_normalisation_impact(persons: DataFrame, units_distinct: DataFrame, charges: DataFrame) -> DataFrame:
    """Speeding-charge rows per make with charge texts as filed and as normalised.

    Normalising turns texts to upper case and every kind of dash into '-'; charges that differ
    in nothing else become one. Shows how many charges the case-sensitive search misses.
    """
    plain = F.regexp_replace(F.upper("CHARGE"), r"\p{Pd}", "-")
    colors, states = top_vehicle_colors(units_distinct), top_vehicle_states(units_distinct)
    before, after = (speeding_charges_by_make(persons, units_distinct, rows.dropDuplicates(), colors, states)
                     for rows in (charges, charges.withColumn("CHARGE", plain)))
    both = (before.select("VEH_MAKE_ID", F.col("COUNT").alias("before"), F.lit(0).alias("after"))
                  .unionByName(after.select("VEH_MAKE_ID", F.lit(0).alias("before"), F.col("COUNT").alias("after"))))
    return (both.groupBy("VEH_MAKE_ID")
                .agg(F.sum("before").alias("count_before"), F.sum("after").alias("count_after"))
                .withColumn("gained", F.col("count_after") - F.col("count_before")))


def top_speeding_makes(persons: DataFrame, units_distinct: DataFrame,
                       charges_distinct: DataFrame, k: int = 5, top_colors: int = 5,
                       top_states: int = 25, colors: DataFrame | None = None,
                       states: DataFrame | None = None, cells: DataFrame | None = None) -> DataFrame:
    """Five makes with most speeding-charge rows among licensed drivers (Analysis 8)."""
    counts = speeding_charges_by_make(persons, units_distinct, charges_distinct, colors, states,
                                      top_colors, top_states, cells)
    return top_k(counts, "COUNT", "VEH_MAKE_ID", k)


TOP_VEHICLE_COLORS_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_COLOR_ID, COUNT(*) AS unit_count FROM u
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""

TOP_VEHICLE_STATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units)
SELECT VEH_LIC_STATE_ID, COUNT(*) AS unit_count FROM u
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 25
"""

SPEEDING_CHARGES_BY_MAKE_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
c AS (SELECT DISTINCT * FROM charges),
colors AS (SELECT VEH_COLOR_ID FROM u GROUP BY 1 ORDER BY COUNT(*) DESC, 1 ASC NULLS LAST LIMIT 5),
states AS (SELECT VEH_LIC_STATE_ID FROM u GROUP BY 1
           ORDER BY COUNT(*) DESC, 1 ASC NULLS LAST LIMIT 25)
SELECT u.VEH_MAKE_ID, COUNT(*) AS COUNT
FROM primaryperson p
JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
JOIN c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE c.CHARGE LIKE '%SPEED%'
  AND p.DRVR_LIC_TYPE_ID NOT IN ('NA', 'UNKNOWN', 'OTHER', 'UNLICENSED')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
GROUP BY 1
"""

SPEEDING_DRIVER_CHARGES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), c AS (SELECT DISTINCT * FROM charges)
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, c.PRSN_NBR AS CHARGED_PRSN_NBR, p.DRVR_LIC_TYPE_ID,
       p.DRVR_LIC_STATE_ID, p.DRVR_ZIP, u.VEH_MAKE_ID, u.VEH_COLOR_ID, u.VEH_LIC_STATE_ID,
       c.CHARGE, c.CITATION_NBR
FROM primaryperson p
JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
JOIN c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
WHERE c.CHARGE LIKE '%SPEED%'
  AND p.DRVR_LIC_TYPE_ID NOT IN ('NA', 'UNKNOWN', 'OTHER', 'UNLICENSED')
"""

_NORMALISED_CHARGES = r"""(SELECT * REPLACE (regexp_replace(upper(CHARGE), '\p{Pd}', '-', 'g') AS CHARGE) FROM charges)"""

CHARGE_TEXT_NORMALISATION_IMPACT_SQL = f"""
SELECT VEH_MAKE_ID, CAST(SUM(b) AS BIGINT) AS count_before, CAST(SUM(a) AS BIGINT) AS count_after,
       CAST(SUM(a) - SUM(b) AS BIGINT) AS gained
FROM (SELECT VEH_MAKE_ID, COUNT AS b, 0 AS a FROM ({SPEEDING_CHARGES_BY_MAKE_SQL})
      UNION ALL
      SELECT VEH_MAKE_ID, 0, COUNT FROM ({SPEEDING_CHARGES_BY_MAKE_SQL.replace("FROM charges", "FROM " + _NORMALISED_CHARGES)}))
GROUP BY 1
"""

TOP_SPEEDING_MAKES_SQL = f"""
SELECT * FROM ({SPEEDING_CHARGES_BY_MAKE_SQL}) ORDER BY COUNT DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


# Runners over a folder of tables ----------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str) -> CrashTables:
    return CrashTables.from_folder(spark, data_dir)


def speeding_tables(spark: SparkSession, data_dir: str) -> CrashTables:
    """The tables with the distinct units stored, cut to what the speeding analyses use of them.

    These count the distinct units several times under different filters. Spark would push each
    filter below the removal of repeats and so repeat that costly step.
    """
    t = _tables(spark, data_dir)
    vehicles = t.units_distinct.select(*KEY, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
    return t.with_frames(units_distinct=write_table(vehicles, workspace.run_folder(spark, "speeding_vehicles")))


def run_male_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return male_fatalities(_tables(spark, data_dir).primaryperson)


def run_male_fatality_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return male_fatality_count(_tables(spark, data_dir).primaryperson)


def run_two_wheeler_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_wheeler_units(_tables(spark, data_dir).units_distinct)


def run_two_wheeler_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_wheeler_count(_tables(spark, data_dir).units_distinct)


def run_speeding_driver_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return speeding_driver_charges(t.primaryperson, t.units_distinct, t.charges_distinct)


def run_charge_text_normalisation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = speeding_tables(spark, data_dir)
    return charge_text_normalisation_impact(t.primaryperson, t.units_distinct, t.charges)


def run_top_state_female(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_state_female(_tables(spark, data_dir).primaryperson)


def run_female_persons_by_licence_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return female_persons_by_licence_state(_tables(spark, data_dir).primaryperson)


def run_makes_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return makes_by_casualties(_tables(spark, data_dir).units_distinct_columns(*CASUALTY_COLUMNS))


def run_casualty_rank_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return casualty_rank_by_make(_tables(spark, data_dir).units_distinct_columns(*CASUALTY_COLUMNS))


def run_top_ethnicity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return top_ethnicity_by_body_style(t.primaryperson, t.units_distinct)


def run_ethnicity_counts_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return ethnicity_counts_by_body_style(t.primaryperson, t.units_distinct)


def run_top_alcohol_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return top_alcohol_zips(t.primaryperson, t.units_distinct)


def run_alcohol_pairs_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return alcohol_pairs_by_zip(t.primaryperson, t.units_distinct)


def run_insured_severe_no_property(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return insured_severe_no_property(t.units, t.damages)


def run_insured_severe_no_property_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return insured_severe_no_property_count(t.units, t.damages)


def run_top_vehicle_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_vehicle_colors(_tables(spark, data_dir).units_distinct)


def run_top_vehicle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_vehicle_states(_tables(spark, data_dir).units_distinct)


def run_speeding_charges_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    t = speeding_tables(spark, data_dir)
    return speeding_charges_by_make(t.primaryperson, t.units_distinct, t.charges_distinct)


def run_top_speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = speeding_tables(spark, data_dir)
    return top_speeding_makes(t.primaryperson, t.units_distinct, t.charges_distinct)
