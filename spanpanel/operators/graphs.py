"""Iterative graph algorithms built from joins and partial aggregations on node and edge tables.

Each algorithm uses the same code path at any scale and runs until convergence. Every iteration is
checkpointed, and superseded checkpoints are deleted.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel.operators.joins import lookup_join
from spanpanel.sources.checkpoints import (
    checkpoint,
    checkpoint_scope,
    delete_checkpoints,
)

TOLERANCE = 1e-11

_STEPS_PER_ITERATION = 8


def solve_linear(constants: DataFrame, edges: DataFrame) -> DataFrame:
    """Solve a sparse linear system and return the ``value`` of each ``node``.

    A node's value is its ``constant`` plus, for each incoming edge, ``weight`` times the value of
    the edge's ``source``. Weights must be non-negative and damped enough for a solution to exist.

    Each iteration propagates the residual along the edges for several steps. Summing the resulting
    terms is plain fixed-point iteration. Weighting them by least squares (reduced rank
    extrapolation) converges much faster, and is used as long as every iteration at least halves
    the residual norm.
    """
    self_loops = constants.select(
        "node", "node", F.lit(0.0), F.col("constant").cast("double")
    )
    terms = [F.col(f"term_{step}") for step in range(_STEPS_PER_ITERATION)]
    with checkpoint_scope(edges.sparkSession) as keep:
        # Self-loops carry each node's constant and earlier terms through the joins.
        edges = edges.select("node", "source", "weight", F.lit(None).alias("constant"))
        edges = checkpoint(edges.union(self_loops))
        state = values = checkpoint(
            constants.select("node", F.col("constant").alias("value"))
        )
        error, use_extrapolation = math.inf, True
        while True:
            state, prev_state = checkpoint(_propagate_residuals(values, edges)), state
            delete_checkpoints(prev_state)
            unconverged_count, gram_matrix = _summarize_terms(state, terms)
            error, prev_error = math.sqrt(gram_matrix[0, 0]), error
            if not math.isfinite(error):
                raise ArithmeticError(
                    "The values grow without bound: the weights do not leak."
                )
            use_extrapolation = (
                use_extrapolation and unconverged_count > 0 and error <= prev_error / 2
            )
            coefficients = (
                _solve_term_coefficients(gram_matrix)
                if use_extrapolation
                else np.ones(len(terms))
            )
            correction = sum(
                term * float(coef) for term, coef in zip(terms, coefficients)
            )
            values = state.select("node", (F.col("value") + correction).alias("value"))
            if not unconverged_count:
                return keep(values)


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in a two-column edge table.

    Each iteration merges every node into the lowest-ranked node within two hops, so a star of any
    size contracts in one iteration. Ranks are rehashed each time, so a constant fraction of the
    nodes is expected to be eliminated per iteration, regardless of graph topology.
    """
    with checkpoint_scope(edges.sparkSession) as keep:
        edges, label_maps = checkpoint(edges.toDF("node", "other")), []
        while not label_maps or not edges.isEmpty():
            label_maps.append(_find_two_hop_min_labels(edges, salt=len(label_maps)))
            labeled_edges = lookup_join(
                edges, label_maps[-1].toDF("node", "one"), ["node"], "inner"
            )
            labeled_edges = lookup_join(
                labeled_edges, label_maps[-1].toDF("other", "two"), ["other"], "inner"
            )
            contracted_edges = labeled_edges.where("one != two").selectExpr(
                "least(one, two)", "greatest(one, two)"
            )
            edges, prev_edges = (
                checkpoint(contracted_edges.toDF("node", "other").distinct()),
                edges,
            )
            delete_checkpoints(prev_edges)
        labels = label_maps.pop()
        for label_map in reversed(label_maps):
            resolved = lookup_join(label_map, labels.toDF("label", "final"), ["label"])
            labels = resolved.select(
                "node", F.coalesce("final", "label").alias("label")
            )
        return keep(labels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in a two-column edge table with its ``component`` ID and ``size``.

    The component ID is the smallest node in the component.
    """
    with checkpoint_scope(edges.sparkSession) as keep:
        labels = component_labels(edges)
        component_id = F.min("node").alias("component")
        size = F.count("*").alias("size")
        components = lookup_join(
            labels, labels.groupBy("label").agg(component_id, size), ["label"]
        )
        return keep(components.drop("label"))


def earliest_arrivals(contacts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find each node's earliest arrival from ``seeds`` along paths with strictly increasing times.

    ``contacts`` holds directed edges from ``source`` to ``node`` at ``time`` and is read in every
    iteration. ``seeds`` has ``node`` and ``time`` columns. Returns ``node``, ``time``, the
    predecessor ``source`` (the smallest on a tie) and the number of ``hops``.

    Each iteration follows only the outgoing contacts of nodes whose arrival has just changed.
    """
    null_source = F.lit(None).cast(contacts.schema["source"].dataType).alias("source")
    seeds = seeds.select("node", "time", null_source, F.lit(0).alias("hops"))
    with checkpoint_scope(contacts.sparkSession) as keep:
        frontier = reached = checkpoint(seeds)
        while not frontier.isEmpty():
            sources = frontier.selectExpr(
                "node AS source", "time AS since", "hops + 1 AS hops"
            )
            outgoing = lookup_join(
                contacts.select("node", "time", "source"), sources, ["source"], "inner"
            )
            known = reached.select(*seeds.columns, F.lit(True).alias("known"))
            candidates = outgoing.where("since < time").select(
                *seeds.columns, F.lit(False)
            )
            # A candidate that ties with a known arrival replaces it, as its hop count is newer.
            best = F.min(F.struct("time", "source", "known", "hops"))
            prev_best = F.min(
                F.when(F.col("known"), F.struct("time", "source", "hops"))
            )
            arrival_cols = [
                best[name].alias(name) for name in ("time", "source", "hops")
            ]
            changed = (~prev_best.eqNullSafe(F.struct(*arrival_cols))).alias("changed")
            updated = (
                known.union(candidates).groupBy("node").agg(*arrival_cols, changed)
            )
            prev_reached, reached = reached, checkpoint(updated)
            delete_checkpoints(prev_reached)
            frontier = reached.where("changed")
        return keep(reached.drop("changed"))


def _find_two_hop_min_labels(edges: DataFrame, salt: int) -> DataFrame:
    """Return each ``node`` with the lowest-ranked node within two hops as its ``label``."""

    def hash_node(node: Column) -> Column:
        return F.xxhash64(node, F.lit(salt))

    node, other = F.col("node"), F.col("other")
    neighbours = edges.union(edges.select(other, node))
    min_endpoint = F.when(hash_node(other) < hash_node(node), other).otherwise(node)
    one_hop = checkpoint(
        neighbours.groupBy(other).agg(
            F.min_by(min_endpoint, hash_node(min_endpoint)).alias("label")
        )
    )
    min_label = F.min_by("label", hash_node(F.col("label"))).alias("label")
    two_hop = checkpoint(
        lookup_join(neighbours, one_hop, ["other"], "inner")
        .groupBy(node)
        .agg(min_label)
    )
    delete_checkpoints(one_hop)
    return two_hop


def _propagate_residuals(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each equation's residual as ``term_0``, plus one term column per propagation step."""
    is_self_loop = F.isnotnull("constant")
    state = values
    for step in range(_STEPS_PER_ITERATION):
        state_cols = state.columns[1:]
        term = F.col("weight") * F.col(state_cols[-1])
        if step == 0:
            term += F.when(is_self_loop, F.col("constant") - F.col("value")).otherwise(
                0.0
            )
        passthrough_aggs = [
            F.sum(F.when(is_self_loop, F.col(name))).alias(name) for name in state_cols
        ]
        messages = edges.join(state.withColumnRenamed("node", "source"), "source")
        state = messages.groupBy("node").agg(
            *passthrough_aggs, F.sum(term).alias(f"term_{step}")
        )
    return state


def _summarize_terms(state: DataFrame, terms: list[Column]) -> tuple[int, np.ndarray]:
    """Return the number of unconverged nodes and the Gram matrix of the terms."""
    exceeds_tolerance = F.abs(terms[-1]) > TOLERANCE * F.abs(
        F.col("value") + sum(terms)
    )
    upper_indices = np.triu_indices(len(terms))
    product_sums = (
        F.coalesce(F.sum(terms[i] * terms[j]), F.lit(0.0))
        for i, j in zip(*upper_indices)
    )
    unconverged_count, *inner_products = state.agg(
        F.count_if(exceeds_tolerance), *product_sums
    ).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = inner_products
    return unconverged_count, gram_matrix


def _solve_term_coefficients(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the term coefficients that minimize the residual.

    Adding a term to the values subtracts it from the residual and adds the next term in its place.
    """
    num_terms = len(gram_matrix)
    diff_matrix = np.eye(num_terms, num_terms - 1) - np.eye(
        num_terms, num_terms - 1, k=-1
    )
    offsets = np.linalg.lstsq(
        diff_matrix.T @ gram_matrix @ diff_matrix, diff_matrix.T @ gram_matrix[:, -1]
    )[0]
    return np.append(1 + offsets, 0.0)
