"""Reconcile attributes across each person's rows and normalize free-text columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.corrections import Corrections
from spanpanel.functions.text import (
    clean_religion,
    lower_charge,
    sentinel_to_null,
    yes_flag,
)
from spanpanel.operators.measures import Measure, last_value, varies
from spanpanel.operators.timelines import Timelines
from spanpanel.plans.cleaning import details
from spanpanel.plans.cleaning.rules import ExclusionRule


def stay_attribute_measures(stints: Timelines) -> dict[str, Measure]:
    """Return measures that apply a stay's latest known attribute values to all of its stints."""
    marital_status = details.values(stints.schema, "marital_status")["marital_status"]
    return {
        "marital_status": last_value(sentinel_to_null(marital_status), skip_nulls=True)
    }


def reconcile_attributes(stints: Timelines, corrections: Corrections) -> Timelines:
    """Apply rule 14 and set person-level attributes to their latest non-null values."""
    person_columns = (
        ["ethnicity", "gender"] if corrections.reconcile_gender else ["ethnicity"]
    )
    attributes = details.values(stints.schema, "birth_year", *person_columns)
    latest_values = {
        name: last_value(attributes[name], skip_nulls=True) for name in person_columns
    }
    stints = stints.scan(
        {"_years_differ": varies(attributes["birth_year"]), **latest_values},
        order=c.STINT_ORDER,
    )
    return stints.exclude(F.col("_years_differ"), ExclusionRule.SEVERAL_BIRTH_YEARS)


def normalize_text_attributes(stints: Timelines, corrections: Corrections) -> Timelines:
    """Lowercase charge and religion, null unknown religions and convert final order to a flag."""
    return stints.with_columns(
        {
            "final_charge": lower_charge("final_charge", corrections.keep_charge_codes),
            "religion": clean_religion("religion", corrections.whole_word_unknowns),
            c.FINAL_ORDER: yes_flag(c.FINAL_ORDER),
        }
    )
