"""Impact analysis for a new version of the facility list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel import columns as c
from spanpanel.functions.geo import haversine_km
from spanpanel.operators.joins import lookup_join
from spanpanel.plans.panel import NEXT_FACILITY
from spanpanel.sources.checkpoints import checkpoint


def facility_list_changes(
    old_df: DataFrame, new_df: DataFrame, clean_df: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Diff two facility list versions and report the affected stints and distances per code.

    Both versions must have one row per facility code. Each transfer in the panel's ``ranges``
    counts toward both its origin and destination. Unknown distances are summed as zero.
    ``distances_gained`` and ``distances_lost`` count transfers whose distance is known in only
    one version.
    """
    facility_versions = checkpoint(
        _facility_details(old_df, "old").join(
            _facility_details(new_df, "new"), c.FACILITY, "full"
        )
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before != after, "changed")
        .otherwise("same")
    )
    changed_cols = (
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(c.FACILITY_DETAILS)
    )
    stint_counts = clean_df.groupBy(c.FACILITY).agg(F.count("*").alias("stints"))
    transfer_totals = _transfer_totals(ranges, facility_versions)
    metric_cols = ["stints", *transfer_totals.drop(c.FACILITY).columns]
    return (
        facility_versions.join(stint_counts, c.FACILITY, "left")
        .join(transfer_totals, c.FACILITY, "left")
        .select(
            c.FACILITY,
            change_type.alias("difference"),
            F.when(before != after, F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            _distance_km(before, after).alias("moved_km"),
            *(F.zeroifnull(name).alias(name) for name in metric_cols),
        )
    )


def _facility_details(facilities: DataFrame, struct_name: str) -> DataFrame:
    details = F.struct(*c.FACILITY_DETAILS).alias(struct_name)
    return facilities.where(F.col(c.FACILITY) != "").select(c.FACILITY, details)


def _transfer_totals(ranges: DataFrame, facility_versions: DataFrame) -> DataFrame:
    """Aggregate transfers into or out of each facility, computing distances once per route."""
    route_cols = [c.FACILITY, NEXT_FACILITY]
    routes = (
        ranges.where(F.col(NEXT_FACILITY) != F.col(c.FACILITY))
        .groupBy(*route_cols)
        .count()
    )
    routes = lookup_join(routes, facility_versions, [c.FACILITY])
    routes = lookup_join(
        routes,
        facility_versions.toDF(NEXT_FACILITY, "next_old", "next_new"),
        [NEXT_FACILITY],
    )
    distance_cols = (
        _distance_km(F.col(name), F.col(f"next_{name}")).alias(name)
        for name in ("old", "new")
    )
    old_km, new_km = F.col("old"), F.col("new")
    transfer_metrics = {
        "transfers": F.lit(1),
        "old_km": old_km,
        "new_km": new_km,
        "affected_km": F.abs(F.zeroifnull(new_km) - F.zeroifnull(old_km)),
        "distances_gained": (old_km.isNull() & new_km.isNotNull()).cast("int"),
        "distances_lost": (old_km.isNotNull() & new_km.isNull()).cast("int"),
    }
    return (
        routes.select(
            F.explode(F.array(*route_cols)).alias("end"), "count", *distance_cols
        )
        .groupBy(F.col("end").alias(c.FACILITY))
        .agg(
            *(
                F.sum(value * F.col("count")).alias(name)
                for name, value in transfer_metrics.items()
            )
        )
    )


def _distance_km(point_a: Column, point_b: Column) -> Column:
    return haversine_km(
        point_a["latitude"],
        point_a["longitude"],
        point_b["latitude"],
        point_b["longitude"],
    )
