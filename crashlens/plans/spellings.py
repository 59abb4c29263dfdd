"""One spelling for each coded label, and one standard wording for each charge.

Case, spacing and misspellings split groups and slip values past filters. Coded labels are the same
if only case and white space differ. Charges are free text: officers add notes and mistype.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import workspace
from crashlens.schema import COMPARED_LABELS, TABLE_COLUMNS
from crashlens.sources.tables import CrashTables

CODED_TABLES = ("crashes", "units", "primaryperson", "endorses", "restricts")


def plain_form(text: Column) -> Column:
    """Upper case, with every run of white space as one space and none outside (Unicode)."""
    return F.upper(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


# Coded labels ---------------------------------------------------------------------------------

def coded_columns(table: str) -> list[str]:
    return [name for name, kind in TABLE_COLUMNS[table] if name.endswith("_ID") and kind.simpleString() == "string"]


def label_standards(tables: CrashTables) -> DataFrame:
    """Every value of every coded column with its standard spelling and its number of cells.

    The standard is the spelling that an analysis compares the column with, if there is one;
    otherwise the commonest, of equally common ones the first in code point order.
    """
    def values(table: str) -> DataFrame:
        cells = F.explode(F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")) for name in coded_columns(table))))
        return (tables.table(table).select(cells.alias("cell")).where("cell.value IS NOT NULL").groupBy("cell.column_name", "cell.value")
                      .agg(F.count(F.lit(1)).alias("cell_count")).select(F.lit(table).alias("table_name"), "*"))

    spark = tables.spark
    fixed = spark.createDataFrame([(column, label) for column, labels in COMPARED_LABELS.items() for label in labels],
                                  "column_name string, fixed string").withColumn("label", plain_form(F.col("fixed")))
    counted = reduce(DataFrame.unionByName, map(values, CODED_TABLES)).withColumn("label", plain_form(F.col("value")))
    common = F.first("value").over(Window.partitionBy("table_name", "column_name", "label").orderBy(F.desc("cell_count"), "value"))
    return (counted.withColumn("common", common).join(F.broadcast(fixed), ["column_name", "label"], "left")
                   .select("table_name", "column_name", "value", F.coalesce("fixed", "common").alias("standard_value"), "cell_count"))


def harmonise_labels(tables: CrashTables, root: str) -> DataFrame:
    """Write the five coded tables with standard spellings below ``root``; return :func:`label_standards`.

    All other columns stay as they are, and so do repeated rows. Harmonising the result changes nothing.
    """
    label_standards(tables).write.parquet(f"{root}/standards")
    standards = tables.spark.read.parquet(f"{root}/standards")
    changed = standards.where("value <> standard_value")
    affected = {tuple(row) for row in changed.select("table_name", "column_name").distinct().collect()}     # names of columns
    for table in CODED_TABLES:
        rows = tables.table(table)
        columns = rows.columns
        for name in coded_columns(table):
            if (table, name) in affected:
                spellings = (changed.where((F.col("table_name") == table) & (F.col("column_name") == name))
                                    .select(F.col("value").alias(name), F.col("standard_value").alias("_standard")))
                rows = rows.join(spellings, name, "left").withColumn(name, F.coalesce("_standard", name)).drop("_standard")
        rows.select(columns).write.parquet(f"{root}/{table}.parquet")
    return standards


LABEL_HARMONISATION_SQL = """
WITH cells AS ({cells}),
v AS (SELECT table_name, column_name, value, COUNT(*) AS cell_count, upper(trim(regexp_replace(value, '\\s+', ' ', 'g'))) AS label
      FROM cells WHERE value IS NOT NULL GROUP BY 1, 2, 3),
fixed AS (SELECT column_name, fixed, upper(regexp_replace(fixed, '\\s+', ' ', 'g')) AS label FROM (VALUES {fixed}) t(column_name, fixed))
SELECT table_name, column_name, value, COALESCE(fixed, FIRST(value) OVER (
         PARTITION BY table_name, column_name, label ORDER BY cell_count DESC, value)) AS standard_value, cell_count
FROM v LEFT JOIN fixed USING (column_name, label)
""".format(
    cells=" UNION ALL ".join(f"SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS value FROM {table}"
                             for table in CODED_TABLES for name in coded_columns(table)),
    fixed=", ".join(f"('{column}', '{label}')" for column, labels in COMPARED_LABELS.items() for label in labels))


def run_label_harmonisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonise_labels(CrashTables.from_folder(spark, data_dir), workspace.run_folder(spark, "label_harmonisation"))


# Charges --------------------------------------------------------------------------------------

NOTE = " - "
FEW_PIECES = 100_000     # pieces of targets that are sent to every task: some 20 MB


def _pieces(length: Column) -> Column:
    """Into how many pieces a text is cut so that every text within a tenth of edits holds one unchanged."""
    longest_partner = F.floor(length * 10 / 9)
    return F.floor(longest_partner / 10) + 1


def _cut(targets: DataFrame) -> DataFrame:
    """Targets once for each of their pieces: one piece more than edits are allowed, so a misspelt form still holds one whole."""
    length, pieces = F.length("target"), _pieces(F.length("target"))
    start = lambda i: F.floor(i * length / pieces)
    return targets.select("target", "target_rank", "digits", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(0).cast("long"), pieces - 1),
        lambda i: F.substring("target", (start(i) + 1).cast("int"), (start(i + 1) - start(i)).cast("int"))))).alias("piece"))


def _misspellings(forms: DataFrame, cut: DataFrame, few: bool) -> DataFrame:
    """(form, target, target_rank): pairs with equal digits whose edit distance is at most a tenth of the longer length.

    Forms and the pieces of targets (see :func:`_cut`) meet where a form holds a piece, and only those pairs are
    compared. A form has hundreds of parts, many times the size that Spark expects of them, so they must never be
    the broadcast side: ``few`` pieces are broadcast instead, many are joined by a shuffle.
    """
    own = F.length("form")
    # Piece lengths that targets of a fitting length can have.
    partner_lengths = F.sequence(own - F.floor(own / 10), F.floor(own * 10 / 9))
    sizes = F.array_distinct(F.flatten(F.transform(partner_lengths, lambda n: F.array(F.floor(n / _pieces(n)), F.ceil(n / _pieces(n))))))
    # Few bytes of forms make much work: spread them over all tasks.
    spread = forms.where(own > 0).repartition(int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions")), "form")
    parts = spread.select("form", "best", "digits", F.explode(F.array_distinct(F.flatten(F.transform(
        sizes, lambda size: F.transform(F.sequence(F.lit(1).cast("long"), F.greatest(own - size + 1, F.lit(1).cast("long"))),
                                        lambda i: F.substring("form", i.cast("int"), size.cast("int"))))))).alias("piece"))
    allowed = F.floor(F.greatest(F.length("form"), F.length("target")) / 10).cast("int")
    return (parts.join(cut.hint("broadcast" if few else "merge"), ["piece", "digits"])
                 .where((F.col("target_rank") < F.col("best")) & (F.abs(F.length("form") - F.length("target")) <= allowed))
                 .select("form", "target", "target_rank").distinct()
                 .where(F.levenshtein("form", "target") <= allowed))


def charge_text_spellings(charges_distinct: DataFrame, root: str) -> DataFrame:
    """Every charge text with its standard wording and the number of distinct charges that have it.

    Forms are ranked by their number of charges. A form is a variant of a higher-ranked one if it is that
    form with a note behind a dash, or a misspelling of it. It leads to the highest-ranked form it is a
    variant of, and so on to a form that is no variant. Intermediate tables are written below ``root``.
    """
    spark = charges_distinct.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    texts = kept(charges_distinct.where("CHARGE IS NOT NULL").groupBy("CHARGE").agg(F.count(F.lit(1)).alias("row_count"))
                 .withColumn("form", plain_form(F.regexp_replace("CHARGE", r"\p{Pd}", "-"))), "texts")
    ranked = texts.groupBy("form").agg(F.sum("row_count").alias("n"))
    rank = F.struct((-F.col("n")).alias("n"), "form")
    forms = kept(ranked.select("form", rank.alias("rank"), F.regexp_replace("form", "[^0-9]", "").alias("digits")), "forms")

    # Notes: a form meets all its beginnings that end before a dash.
    ends = F.filter(F.sequence(F.lit(1), F.greatest(F.length("form"), F.lit(1))), lambda i: F.substring("form", i, F.lit(len(NOTE))) == NOTE)
    begins = forms.select("form", "rank", F.explode(ends).alias("end")).select("form", "rank", F.substring("form", F.lit(1), F.col("end") - 1).alias("target"))
    noted = (begins.join(forms.select(F.col("form").alias("target"), F.col("rank").alias("target_rank")), "target")
                   .where("target_rank < rank").groupBy("form").agg(F.min("target_rank").alias("noted")))
    open_forms = kept(forms.join(noted, "form", "left").select("form", "digits", F.coalesce("noted", "rank").alias("best")), "noted")

    # Misspellings: forms are compared with the commonest targets first. Whoever finds one there is done, as all
    # other targets rank lower; so the many misspellings and notes of a common form are not compared with each other.
    most = -(forms.agg(F.min("rank.n")).first()[0] or 0)
    for least in [100 ** i for i in range(9, -1, -1) if 100 ** i <= most]:
        ranked_here = F.col("rank.n").between(1 - 100 * least, -least)
        cut = kept(_cut(forms.where(ranked_here).select(F.col("form").alias("target"), F.col("rank").alias("target_rank"), "digits")), f"pieces_{least}")
        found = (_misspellings(open_forms.where(F.col("best.n") > -100 * least), cut, few=cut.count() <= FEW_PIECES)
                 .groupBy("form").agg(F.min("target_rank").alias("found")))
        open_forms = kept(open_forms.join(found, "form", "left").select("form", "digits", F.least("best", "found").alias("best")), f"best_{least}")
    leads = open_forms.select("form", F.col("best.form").alias("standard"))

    step = 0
    while True:      # each step doubles the length of the chains followed
        step += 1
        onward = leads.select(F.col("form").alias("standard"), F.col("standard").alias("next"))
        further = kept(leads.join(onward, "standard").select("form", F.col("next").alias("standard"), (F.col("next") != F.col("standard")).alias("moved")),
                       f"leads_{step}")
        leads = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return texts.join(leads, "form").select("CHARGE", F.col("standard").alias("standard_charge"), "row_count")


def run_charge_text_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_text_spellings(CrashTables.from_folder(spark, data_dir).charges_distinct,
                                 workspace.run_folder(spark, "charge_text_spellings"))
