"""Standard spellings of labels and charges."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter

import pytest

from crashlens.plans import spellings
from crashlens.plans.spellings import CODED_TABLES, charge_text_spellings, harmonise_labels
from crashlens.sources.tables import CrashTables


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _standards(charges):
    """Every pair of forms compared, one by one."""
    counts = Counter(text for text, *_ in set(charges) if text is not None)
    form = {text: " ".join("".join("-" if unicodedata.category(c) == "Pd" else c for c in text).split()).upper() for text in counts}
    total = Counter()
    for text, n in counts.items():
        total[form[text]] += n
    order = sorted(total, key=lambda f: (-total[f], f))
    standard = {}
    for place, a in enumerate(order):
        standard[a] = a
        for b in order[:place]:
            longer = max(len(a), len(b))
            if a.startswith(b + " - ") or (re.findall("[0-9]", a) == re.findall("[0-9]", b) and abs(len(a) - len(b)) <= longer // 10
                                           and _distance(a, b) * 10 <= longer):
                standard[a] = standard[b]
                break
    return {(text, standard[form[text]], n) for text, n in counts.items()}


# Charge texts made up for the test, with typing errors and notes.
MADE_UP = (["SPEEDING 15 OVER"] * 9 + ["SPEEDING 15 OVR", "SPEEDING 10 OVER", "speeding  15 over", "SPEEDNG 15 OVER - SEEN BY RADAR"]
           + ["NO SEAT BELT - DRIVER"] * 4 + ["NO SEAT BELT – DRIVER", "NO SEAT BELT - DRIVR - NIGHT", "NO SEAT BELT", "DWI", "DWl", "", "  ", None]
           + ["A LONG TEXT THAT IS MISTYPED IN SEVERAL PLACES", "A LONG TXT THAT IS MISTYPED IN SEVERL PLACES", "A LNG TXT THAT IS MISTYPD IN SEVERL PLACES",
              "straße gesperrt!", "STRASSE GESPERRT", "STRASSE GESPERT", "X - - Y", "X -", "X"])


@pytest.mark.parametrize("folder", [None, "sf0.001"])
def test_charge_spellings(spark, data_root, scratch_dir, folder):
    if folder:
        charges = CrashTables.from_folder(spark, os.path.join(data_root, folder)).charges_distinct
    else:
        charges = spark.createDataFrame([(text, i) for i, text in enumerate(MADE_UP)], "CHARGE string, PRSN_NBR int")
    found = charge_text_spellings(charges, os.path.join(scratch_dir, "charges"))
    expected = _standards([tuple(row) for row in charges.select("CHARGE", *[c for c in charges.columns if c != "CHARGE"]).collect()])
    assert {tuple(row) for row in found.collect()} == expected


@pytest.mark.parametrize("few", [True, False])
def test_parts_of_forms_are_never_broadcast(spark, few, capsys):
    """The parts of all forms outgrow any one machine; the pieces of a few targets do not."""
    forms = spark.createDataFrame([("SPEEDNG", (-1, "SPEEDNG"), ""), ("SPEEDING IN A ZONE", (-1, "SPEEDING IN A ZONE"), ""),
                                   ("SPEEDNG IN A ZONE", (-1, "SPEEDNG IN A ZONE"), "")],
                                  "form string, best struct<n: long, form: string>, digits string")
    targets = spark.createDataFrame([("SPEEDING IN A ZONE", (-5, "SPEEDING IN A ZONE"), "")],
                                    "target string, target_rank struct<n: long, form: string>, digits string")
    found = spellings._misspellings(forms, spellings._cut(targets), few)
    assert {row["form"] for row in found.collect()} == {"SPEEDING IN A ZONE", "SPEEDNG IN A ZONE"}
    found.explain()
    plan = capsys.readouterr().out
    assert ("BuildRight" in plan) == few and "BuildLeft" not in plan


def test_common_forms_come_first_whatever_the_join(spark, scratch_dir, monkeypatch):
    """Charge texts made up for the test: forms with over a hundred charges, their misspellings, and misspellings of rare ones."""
    monkeypatch.setattr(spellings, "FEW_PIECES", 0)
    texts = ["FAILED TO CONTROL SPEED"] * 120 + ["FAILED TO CONTROL SPED"] * 3 + ["FAILED TO CONTRL SPED", "FAILD TO CONTRL SPED", "RAN A RED LIGHT", "RAN A RED LIGT"]
    charges = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "CHARGE string, PRSN_NBR int")
    found = charge_text_spellings(charges, os.path.join(scratch_dir, "charges"))
    assert {tuple(row) for row in found.collect()} == _standards([tuple(row) for row in charges.collect()])


def test_no_charges(spark, scratch_dir):
    nothing = spark.createDataFrame([(None,)], "CHARGE string")
    assert charge_text_spellings(nothing, os.path.join(scratch_dir, "charges")).isEmpty()


def test_harmonised_tables_need_no_second_run(spark, small_dir, scratch_dir):
    before = CrashTables.from_folder(spark, small_dir)
    first = harmonise_labels(before, os.path.join(scratch_dir, "first"))
    assert not first.where("value <> standard_value").isEmpty()
    after = CrashTables(spark, {name: os.path.join(scratch_dir, "first", f"{name}.parquet") for name in CODED_TABLES})
    assert harmonise_labels(after, os.path.join(scratch_dir, "second")).where("value <> standard_value").isEmpty()
    standard = {(r["table_name"], r["column_name"], r["value"]): r["standard_value"] for r in first.collect()}
    for name in CODED_TABLES:
        columns = before.table(name).columns
        assert after.table(name).columns == columns
        expected = Counter(tuple(standard.get((name, c, v), v) for c, v in zip(columns, row)) for row in before.table(name).collect())
        assert Counter(map(tuple, after.table(name).collect())) == expected
