"""Test that reports size partitions by row count, regardless of the shuffle partition setting."""

import re

import pytest

from spanpanel import columns as c
from spanpanel.queries import audit, population, quality, releases, stays
from spanpanel.session import TASK_ROWS, shuffle_partitions
from spanpanel.sources import checkpoints
from tests.support.plans import plan_of
from tests.support.rows import load


@pytest.fixture
def plans(spark, messy, sample, setting, monkeypatch):
    """Return a function that captures a report's checkpoint and result plans, sized for 12 tasks."""
    original_save = checkpoints._save
    captured_plans = []

    def spy_save(df, *args, **kwargs):
        captured_plans.append(plan_of(df))
        return original_save(df, *args, **kwargs)

    def capture_plans(report):
        # Only the sample dataset includes facility workbooks.
        folder = sample if report is quality.facility_list_changes else messy
        setting(TASK_ROWS, load(folder, "raw_stints").num_rows // 12)
        captured_plans.append(plan_of(report(spark, folder)))
        return "\n".join(captured_plans)

    monkeypatch.setattr(checkpoints, "_save", spy_save)
    return capture_plans


@pytest.mark.parametrize(
    "report", [releases.panel_changes_by_release, population.panel_undercount]
)
def test_person_day_overlay_avoids_extra_shuffle(plans, report):
    assert not re.search(rf"hashpartitioning\({c.PERSON}.*_since", plans(report))


def test_correction_differences_scales_partitions_with_row_count(spark, plans):
    plan = plans(audit.correction_differences)
    partition_counts = re.findall(rf"hashpartitioning\({c.STINT_ID}.*, (\d+)\)", plan)
    assert len(partition_counts) == 2 and min(
        map(int, partition_counts)
    ) > shuffle_partitions(spark)


def test_distinct_person_count_by_area_and_month_avoids_extra_shuffle(plans):
    plan = plans(population.average_daily_population)
    assert not re.search(rf"hashpartitioning\(.*{c.PERSON}.*ENSURE_REQUIREMENTS", plan)


def test_next_stay_lookup_avoids_extra_shuffle(plans):
    plan = plans(stays.rebooking_rates)
    assert not re.search(rf"hashpartitioning\(.*{c.PERSON}.*ENSURE_REQUIREMENTS", plan)
