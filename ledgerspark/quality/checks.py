"""Table-level data quality checks, using one scan per ``CHECKS_PER_SCAN`` distinct checks."""

from __future__ import annotations

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, from_json, inline, lit
from pyspark.sql.types import NumericType, StructType

from ledgerspark.errors import ChecksFailedError
from ledgerspark.functions.names import quoted
from ledgerspark.operators.frames import aggregate_by, union_all, union_tagged
from ledgerspark.runtime import materialize

log = logging.getLogger(__name__)

# Each check adds an expression to the plan, so large suites are evaluated in batches.
CHECKS_PER_SCAN = 250

Bound = int | Decimal | None

OUTCOME_EXPR = """CASE WHEN failed_count = 0 THEN 'passed'
                  WHEN failed_count > 0 THEN 'failed' ELSE 'error' END AS outcome"""

_FAILURE_TEMPLATE = "%(table_name)s: %(check_type)s on %(checked_column)s: %(outcome)s (%(failed_count)s)"
_COUNT_COLUMNS = ("row_count", "null_count", "failed_count")
_RULES_SCHEMA = """array<struct<rule_id bigint, check_type string, checked_column string,
                        places array<int>>>"""


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    Attributes:
        kind: ``not_null``; ``between``, with optional inclusive bounds; ``unique``; or
            ``satisfies``, with a SQL ``condition``. Nulls pass all checks except ``not_null``.
        rule_id: An identifier passed through to the check result.
    """

    kind: str
    column: str
    min_value: Bound = None
    max_value: Bound = None
    condition: str | None = None
    rule_id: int | None = None

    def applies_to(self, schema: StructType) -> bool:
        """Return whether the check can run against ``schema``. Column names must match exactly."""
        if self.column not in schema.names:
            return False
        if self.kind == "between":
            return isinstance(schema[self.column].dataType, NumericType)
        return self.kind == "unique" or self.violation is not None

    @property
    def is_null(self) -> str:
        """SQL predicate matching rows where the checked column is null."""
        return f"{quoted(self.column)} IS NULL"

    @property
    def violation(self) -> str | None:
        """SQL predicate matching rows that fail the check, or None if it is not row-level."""
        if self.kind == "not_null":
            return self.is_null
        if self.kind == "between":
            column = quoted(self.column)
            bounds = {"<": self.min_value, ">": self.max_value}
            predicates = [
                f"{column} {op} {bound}"
                for op, bound in bounds.items()
                if bound is not None
            ]
            return " OR ".join(predicates) or "false"
        if self.kind == "satisfies" and self.condition:
            return f"NOT ({self.condition})"
        return None


# Maps each table name to its checks.
Suites = Mapping[str, Sequence[Check]]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``row_count``, ``null_count``, ``failed_count`` and ``outcome``, one row per check.

    ``failed_count`` is the number of failing rows, or of duplicated values for ``unique``. A check
    that cannot run gets null counts and the outcome ``error``; the other checks still run.
    """
    check_indices, batches = {}, defaultdict(list)
    for check in checks:
        index = check_indices.setdefault(
            replace(check, rule_id=None), len(check_indices)
        )
        batches[index // CHECKS_PER_SCAN].append(check)
    return union_all(_run_check_batch(df, batch) for batch in batches.values() or [[]])


def run_suites(tables: Mapping[str, DataFrame], suites: Suites) -> DataFrame:
    """Call ``run_checks`` for each suite and union the results, tagged with ``table_name``."""
    results = {name: run_checks(tables[name], suite) for name, suite in suites.items()}
    return union_tagged("table_name", results)


def find_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return rows that fail any row-level check, with the failed ``rule_ids`` sorted ascending."""
    applicable = [
        check for check in checks if check.violation and check.applies_to(df.schema)
    ]
    *earlier_batches, last_batch = list(batched(applicable, CHECKS_PER_SCAN)) or [()]
    df = df.withColumn("rule_ids", expr("CAST(array() AS array<bigint>)"))
    for batch in earlier_batches:
        df = materialize(_with_failed_rule_ids(df, batch), "checked-rows")
    failure_expr = " OR ".join(
        ["size(rule_ids) > 0", *(f"({check.violation})" for check in last_batch)]
    )
    failing_df = _with_failed_rule_ids(df.filter(failure_expr), last_batch)
    return failing_df.withColumn(
        "rule_ids", expr("array_sort(array_compact(rule_ids))")
    )


def require_passed(results_df: DataFrame, label: str, tables: Sequence[str]) -> None:
    """Log failures and per-table pass counts, then raise a single error if any table failed."""
    total, failed = Counter(), Counter()
    for result in results_df.collect():
        total[result.table_name] += 1
        if result.outcome != "passed":
            failed[result.table_name] += 1
            log.error(_FAILURE_TEMPLATE, result.asDict())
    for name in tables:
        if total[name]:
            log.info(
                "%s: %s passed %d of %d",
                label,
                name,
                total[name] - failed[name],
                total[name],
            )
        else:
            log.warning("%s: %s has no checks", label, name)
    if failed:
        raise ChecksFailedError(label, [name for name in tables if name in failed])


def _with_failed_rule_ids(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Append each failed check's ID to ``rule_ids``, using null for checks without an ID."""
    id_exprs = (
        f"if({c.violation}, array({json.dumps(c.rule_id)}), array())" for c in checks
    )
    return df.withColumn(
        "rule_ids", expr(f"concat({', '.join(['rule_ids', *id_exprs])})")
    )


def _run_check_batch(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    applicable = {check for check in checks if check.applies_to(df.schema)}
    conditions = {"true"} | {
        sql for c in applicable for sql in (c.is_null, c.violation) if sql
    }
    count_aliases = {sql: f"_rows_{i}" for i, sql in enumerate(sorted(conditions))}
    unique_columns = sorted(
        {check.column for check in applicable if check.kind == "unique"}
    )
    dup_aliases = {column: f"_repeats_{i}" for i, column in enumerate(unique_columns)}
    aliases = [*count_aliases.values(), *dup_aliases.values()]

    def build_rule(check: Check) -> dict:
        """Return check metadata and the indices of its counts in ``tallies`` (-1 if it cannot run)."""
        indices = [-1] * len(_COUNT_COLUMNS)
        if check in applicable:
            failed = (
                dup_aliases[check.column]
                if check.kind == "unique"
                else count_aliases[check.violation]
            )
            indices = [
                aliases.index(name)
                for name in (
                    count_aliases["true"],
                    count_aliases[check.is_null],
                    failed,
                )
            ]
        metadata = {
            "rule_id": check.rule_id,
            "check_type": check.kind,
            "checked_column": check.column,
        }
        return metadata | {"places": indices}

    rules = inline(
        from_json(lit(json.dumps(list(map(build_rule, checks)))), _RULES_SCHEMA)
    )
    count_exprs = (
        f"get(tallies, places[{i}]) AS {name}" for i, name in enumerate(_COUNT_COLUMNS)
    )
    results_df = _aggregate_check_counts(df, count_aliases, dup_aliases).select(
        array(*aliases).alias("tallies"), rules
    )
    return results_df.selectExpr("* EXCEPT (tallies, places)", *count_exprs).selectExpr(
        "*", OUTCOME_EXPR
    )


def _aggregate_check_counts(
    df: DataFrame, count_aliases: Mapping[str, str], dup_aliases: Mapping[str, str]
) -> DataFrame:
    """Return one row with the match count per predicate and the duplicated value count per column.

    ``count_aliases`` maps predicates to output names; ``dup_aliases`` does the same for columns.
    Each of those columns is a grouping set. The match counts are summed from the first set.
    """
    if not dup_aliases:
        return aggregate_by(
            df, [], **{name: f"count_if({sql})" for sql, name in count_aliases.items()}
        )
    columns = [quoted(column) for column in dup_aliases]
    grouped_df = df.groupingSets([[column] for column in columns], *columns).agg(
        expr(f"grouping({columns[0]}) = 0 AS _first_set"),
        *(expr(f"count_if({sql}) AS {name}") for sql, name in count_aliases.items()),
    )
    return aggregate_by(
        grouped_df,
        [],
        **{
            name: f"coalesce(sum({name}) FILTER (WHERE _first_set), 0)"
            for name in count_aliases.values()
        },
        **{
            name: f"count_if({quoted(column)} IS NOT NULL AND {count_aliases['true']} > 1)"
            for column, name in dup_aliases.items()
        },
    )
