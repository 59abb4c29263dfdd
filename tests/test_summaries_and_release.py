"""Daily summaries add up to the analyses; the public release hides small groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans import analyses
from crashlens.plans.release import GROUP, public_person_release
from crashlens.plans.summaries import monthly_summaries, write_daily_summaries
from crashlens.sources.tables import CrashTables


def _totals(rows):
    return {(r["analysis"], r["item_group"], r["item"]): r["n"] for r in
            rows.groupBy("analysis", "item_group", "item").agg(F.sum("estimate").alias("n")).collect()}


def test_summaries_add_up_to_the_analyses(spark, small_dir, scratch_dir):
    t = CrashTables.from_folder(spark, small_dir)
    exact = monthly_summaries(write_daily_summaries(t, f"{scratch_dir}/exact", share=0))
    found = _totals(exact)
    p, u, c = t.primaryperson, t.units_distinct, t.charges_distinct
    expected = {("Analysis1", None, None): analyses.male_fatalities(p).distinct().count(),
                ("Analysis2", None, None): analyses.two_wheeler_units(u).count(),
                ("Analysis7", None, None): analyses.insured_severe_no_property(u, t.damages).count()}
    for name, df in (("Analysis3", analyses.female_persons_by_licence_state(p)),
                     ("Analysis4", analyses.casualty_totals_by_make(u)),
                     ("Analysis6", analyses.alcohol_pairs_by_zip(p, u)),
                     ("Analysis8", analyses.speeding_charges_by_make(p, u, c))):
        expected |= {(name, None, item): n for item, n in df.collect()}
    expected |= {("Analysis5", style, ethnicity): n
                 for style, ethnicity, n in analyses.ethnicity_pair_counts(p, u).collect()}
    assert found == {key: n for key, n in expected.items() if n}

    # Summaries that leave out small items stay within their share of each month's total.
    share = 0.1
    short = monthly_summaries(write_daily_summaries(t, f"{scratch_dir}/short", share=share))
    key = ["month", "analysis", "item_group", "item"]
    held = {tuple(r[k] for k in key): r["estimate"] for r in short.collect()}
    rows, totals = exact.collect(), {}
    for r in rows:
        group = tuple(r[k] for k in key[:3])
        totals[group] = totals.get(group, 0) + r["estimate"]
    assert len(held) < len(rows)
    for r in rows:
        lost = r["estimate"] - held.get(tuple(r[k] for k in key), 0)
        assert 0 <= lost <= share * totals[tuple(r[k] for k in key[:3])]


def test_every_released_group_has_ten_people(spark, mid_dir):
    t = CrashTables.from_folder(spark, mid_dir)
    released = public_person_release(t.primaryperson, t.crashes)
    assert released.groupBy(*GROUP).count().where("count < 10").isEmpty()
    assert "WITHHELD" in {r[0] for r in released.select("county").distinct().collect()}


def test_a_crash_with_very_many_persons_is_not_sorted_in_one_task(spark, small_dir, capsys):
    t = CrashTables.from_folder(spark, small_dir)
    public_person_release(t.primaryperson, t.crashes).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("REPARTITION_BY_COL") >= 3
