"""Agency master data: hierarchy resolution, rollups and fuzzy name matching."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace, translate

from ledgerspark.functions.parsing import strip_text
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import lookup_join, salted_join
from ledgerspark.operators.spellings import find_one_edit_links
from ledgerspark.operators.trees import SubtreeAggregator, resolve_roots
from ledgerspark.runtime import materialize, run_concurrently
from ledgerspark.statements import ARRIVAL_SEQ_COLUMN


def resolve_top_level_agencies(units: DataFrame) -> DataFrame:
    """Map each unit to its top-level agency, or flag its chain as an ``orphan`` or a ``cycle``."""
    named_units = units.withColumn("agency_name", strip_text("agency_nm"))
    roots = named_units.filter("parent_unit_id IS NULL").selectExpr(
        "unit_id AS top", "agency_name AS top_agency_name"
    )
    resolved = lookup_join(resolve_roots(_links(units)), roots, ["top"], ["node"])
    return named_units.join(resolved, expr("unit_id = node")).selectExpr(
        "unit_id",
        "agency_name",
        "status",
        "top AS top_unit_id",
        "top_agency_name",
        "int(depth) AS depth",
    )


def roll_up_amounts(units: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each unit's own amount, subtree total and reporting unit count per fiscal year.

    An entry is assigned to the lowest unit id with its agency name. Unmatched entries are dropped.
    """
    yearly = aggregate_by(
        entries, ["category", "fiscal_year"], own_amount="sum(amount)"
    )
    own_amounts, aggregator = run_concurrently(
        units.sparkSession,
        lambda: materialize(
            yearly.join(_map_agencies_to_units(units), "category").drop("category"),
            "own",
        ),
        lambda: SubtreeAggregator(_links(units)),
    )
    measures = own_amounts.selectExpr(
        "node", "fiscal_year", "own_amount AS total", "1L AS reporting_units"
    )
    totals = aggregator.sums(measures, by=["fiscal_year"])
    return totals.join(own_amounts, ["node", "fiscal_year"], "left").selectExpr(
        "node AS unit_id",
        "fiscal_year",
        "coalesce(own_amount, 0) AS own_amount",
        "total AS total_amount",
        "reporting_units",
    )


def get_unassigned_amounts(units: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate the unmatched entries that ``roll_up_amounts`` drops, by agency and fiscal year."""
    yearly = aggregate_by(
        entries,
        ["category", "fiscal_year"],
        entry_count="count(*)",
        amount="sum(amount)",
        last_date="max(date)",
    )
    # Avoid an anti join: Spark may push it below the aggregation, where a single task would sort
    # all rows of a large agency.
    assigned = _map_agencies_to_units(units).selectExpr("category", "true AS is_owned")
    return (
        yearly.join(assigned, "category", "left")
        .filter("is_owned IS NULL")
        .drop("is_owned")
    )


def cluster_similar_names(valid_df: DataFrame) -> DataFrame:
    """Cluster category names linked by chains of single edits under their most frequent spelling.

    Names are compared after lowercasing A-Z and collapsing runs of ASCII whitespace to one space.
    """
    spellings = aggregate_by(
        valid_df,
        ["category"],
        row_count="count(*)",
        total="sum(amount)",
        node=f"min({ARRIVAL_SEQ_COLUMN})",
    )
    names = materialize(spellings, "names")
    lowercased = translate("category", ascii_uppercase, ascii_lowercase)
    normalized = names.select(
        "node", regexp_replace(lowercased, r"[ \t\r\n]+", " ").alias("text")
    )
    distinct_names = aggregate_by(
        normalized, ["text"], first="min(node)", spellings="count(*)"
    )

    duplicates = distinct_names.filter("spellings > 1")
    exact_matches = salted_join(
        normalized, duplicates, ["text"], ["node"], "inner", key_size="spellings"
    )
    fuzzy_matches = find_one_edit_links(
        distinct_names.selectExpr("first AS node", "text")
    )
    components = connected_components(
        fuzzy_matches.union(exact_matches.select("node", "first"))
    )

    members = names.join(components, "node", "left").withColumn(
        "component", expr("coalesce(component, node)")
    )
    clusters = aggregate_by(
        members,
        ["component"],
        canonical_name="min_by(category, struct(-row_count, category))",
        cluster_size="count(*)",
        cluster_total="sum(total)",
    )
    clustered = salted_join(
        members, clusters, ["component"], ["node"], key_size="cluster_size"
    )
    return clustered.drop("node", "total", "component")


def _map_agencies_to_units(units: DataFrame) -> DataFrame:
    return aggregate_by(
        units, [strip_text("agency_nm").alias("category")], node="min(unit_id)"
    )


def _links(units: DataFrame) -> DataFrame:
    return units.selectExpr("unit_id AS node", "parent_unit_id AS parent")
