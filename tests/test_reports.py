"""Test reports against hand-computed results and check their invariants on a larger dataset."""

from datetime import timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest

from ledgerspark.ready_made import discover_queries
from ledgerspark.sources.inputs import read_entries
from ledgerspark.statements import CASH_BALANCE, OUTLAYS, REVENUES
from tests import made_up
from tests.compare import collect_sorted_rows
from tests.made_up import bronze, make_page_body, response, responses

QUERIES = discover_queries()

# 2024 sums to zero and has a tie. B's prior-year total is zero, and C has no prior-year rows.
NET_COST = [
    ("2023-01-31", "2023", "A", "1", "10"),
    ("2023-01-31", "2023", "A", "1", "99"),
    ("2023-01-31", "2023", "A", None, "5"),
    ("2023-06-30", "2023", "A", "1", "junk"),
    ("2024-01-31", "2024", "A", "1", "20"),
    ("2024-04-30", "2024", "A", "1", "-30"),
    ("2023-02-28", "2023", "B", "1", "0"),
    ("2024-02-29", "2024", "B", " ", "5"),
    ("2022-03-31", "2022", "C", "1", "7"),
    ("2024-03-31", "2024", "C", "1", "5"),
]
OPERATIONS = [
    ("2023-09-30", "2023", "X", "rent", "10"),
    ("2023-11-30", "2024", "X", "rent", "14"),
    ("2023-11-30", "2024", "X", "rent", "15"),
    ("2023-09-30", "2023", "X", None, "6"),
    ("2023-10-31", "2024", "X", None, "1"),
    ("2023-09-30", "2023", "X", "old", "3"),
    ("2023-10-31", "2024", "X", "new", "-14"),
    ("2023-10-31", "2024", "Y", "fees", "0"),
]
POSITIONS = [
    ("2024-01-30", "2024", "K", "a", "4"),
    ("2024-01-30", "2023", "K", "a", "77"),
    ("2024-01-31", "2024", "K", "a", "-2"),
    ("2024-02-02", "2024", "K", "a", "6"),
    ("2024-01-31", "2024", "K", None, "2"),
    ("2024-02-01", "2024", "K", None, "-1"),
]
UNITS = {
    "unit_id": [1, 2, 3],
    "parent_unit_id": [None, 1, 1],
    "agency_nm": ["A", " B", None],
}

# Query name -> expected rows, with a dash for null.
EXPECTED_RESULTS = {
    "category_trend": """
        A 2023 2023-01-01 1  15   -
        A 2024 2024-01-01 2  20   5
        A 2024 2024-04-01 3 -30 -50
        B 2023 2023-02-01 1   0   -
        B 2024 2024-02-01 2   5   5
        C 2024 2024-03-01 1   5   -""",
    "top_yoy_variance": """
        2024 1 A 20 15 5 0.333333
        2024 2 B  5  0 5 -""",
    "category_share": """
        2022 C   7  7 1 1 1
        2023 A  15 15 1 1 1
        2023 B   0 15 0 2 1
        2024 A -10  0 - 3 -
        2024 B   5  0 - 1 -
        2024 C   5  0 - 2 -""",
    "fiscal_year_to_date": """
        A 2023 2023-01-01  15  15  -   -
        A 2024 2024-01-01  20  20 15   5
        A 2024 2024-04-01 -30 -10 15 -25
        B 2023 2023-02-01   0   0  -   -
        B 2024 2024-02-01   5   5  0   5
        C 2022 2022-03-01   7   7  -   -
        C 2024 2024-03-01   5   5  -   -""",
    "quarterly_statement_export": """
        2022 C -  7   - -   7
        2023 A - 15   - -  15
        2023 B -  0   - -   0
        2024 A - 20 -30 - -10
        2024 B -  5   - -   5
        2024 C -  5   - -   5""",
    "trailing_twelve_months": """
        X new  2023-10-01 -14 -14 1
        X old  2023-09-01   3   3 1
        X rent 2023-09-01  10  10 1
        X rent 2023-10-01   0  10 1
        X rent 2023-11-01  14  24 2
        X -    2023-09-01   6   6 1
        X -    2023-10-01   1   7 2
        Y fees 2023-10-01   0   0 1""",
    "outlays_subtotals": """
        0 -    - - -     20 7
        1 2023 - - -     19 3
        1 2024 - - -      1 4
        2 2023 4 - -     19 3
        2 2024 1 - -      1 4
        3 2023 4 X -     19 3
        3 2024 1 X -      1 3
        3 2024 1 Y -      0 1
        4 2023 4 X old    3 1
        4 2023 4 X rent  10 1
        4 2023 4 X -      6 1
        4 2024 1 X new  -14 1
        4 2024 1 X rent  14 1
        4 2024 1 X -      1 1
        4 2024 1 Y fees   0 1""",
    "top_line_items_per_account": """
        2023 X 1 rent  10 1
        2023 X 2 -      6 1
        2023 X 3 old    3 1
        2024 X 1 new  -14 1
        2024 X 2 rent  14 1
        2024 X 3 -      1 1
        2024 Y 1 fees   0 1""",
    "outlays_variance_bridge": "X 2024 19 -14 -3 4 -5 1",
    "fct_cash_daily": """
        K 2024-01-30  4 1 1
        K 2024-01-31  0 2 2
        K 2024-02-01 -3 2 1
        K 2024-02-02  6 1 1""",
    "cash_monthly_balances": """
        K a 2024-01-01 2  - -2 -2  1 1
        K a 2024-02-01 2 -2  6 -2  2 1
        K - 2024-01-01 1  -  2  2  2 0
        K - 2024-02-01 1  2 -1 -1 -1 1""",
    "cash_overdraft_episodes": """
        K a 2024-01-31 2024-02-01 2 -2 True
        K - 2024-02-01 2024-02-01 1 -1 False""",
    "statements_drill_across": """
        2022 2022-03-01   7   -  - 1
        2023 2023-01-01  15   -  - 1
        2023 2023-02-01   0   -  - 1
        2023 2023-09-01   -  19  - 0
        2023 2024-01-01   -   - 77 0
        2024 2023-10-01   - -13  - 0
        2024 2023-11-01   -  14  - 0
        2024 2024-01-01  20   -  0 1
        2024 2024-02-01   5   -  5 1
        2024 2024-03-01   5   -  - 1
        2024 2024-04-01 -30   -  - 1""",
    "grain_uniqueness_check": """
        outlays  2023-11-30 2024 X rent 2 2 1 14 15 True
        revenues 2023-01-31 2023 A 1    2 2 1 10 99 True""",
    "layer_amount_reconciliation": """
        outlays  2023  19 0   0  19 3  57
        outlays  2024  16 0  30 -14 1 -14
        revenues 2022   7 0   0   7 1   7
        revenues 2023 114 0 104  10 3  30
        revenues 2024   0 0   0   0 1   0""",
    "period_coverage": """
        2022 2022-03-01 1 0 0 True
        2023 2023-01-01 3 0 0 True
        2023 2023-02-01 1 0 0 True
        2023 2023-09-01 0 3 0 True
        2023 2024-01-01 0 0 1 False
        2024 2023-10-01 0 3 0 True
        2024 2023-11-01 0 2 0 False
        2024 2024-01-01 1 0 3 False
        2024 2024-02-01 1 0 2 False
        2024 2024-03-01 1 0 0 False
        2024 2024-04-01 1 0 0 False""",
    "source_freshness": """
        cash_balance test  6 2024-10-07 2024-02-02 250  6 False
        outlays      test  8 2024-10-07 2023-11-30 342  8 False
        revenues     test 10 2024-10-07 2024-04-30 465 10 False""",
    "reporting_gaps": """
        A 2023-02-01 2023-12-01 11 1
        A 2024-02-01 2024-03-01  2 0
        B 2023-03-01 2024-01-01 11 0
        C 2022-04-01 2024-02-01 23 0""",
    "unparsed_value_patterns": "revenues net_cost_bil_amt a 1 1 junk",
    "agencies_without_unit": """
        C 2022 1 7 2022-03-31
        C 2024 1 5 2024-03-31""",
}

# Query name -> SQL over the query's ``result`` and input entries. Every row must be true.
INVARIANTS = {
    "category_trend": """SELECT coalesce(sum(change), 0)
        = arg_max(amount, point_no) - arg_min(amount, point_no) FROM result GROUP BY agency_name""",
    "category_share": """SELECT abs(sum(share) - 1) < 1e-9
        FROM result WHERE year_total != 0 GROUP BY fiscal_year""",
    "fiscal_year_to_date": """SELECT arg_max(ytd_amount, period_start_date) = (
            SELECT sum(amount) FROM revenues
            WHERE category = agency_name AND fiscal_year = result.fiscal_year)
        FROM result GROUP BY agency_name, fiscal_year""",
    "trailing_twelve_months": """SELECT sum(amount) = (
            SELECT sum(amount) FROM outlays
            WHERE category = account AND line IS NOT DISTINCT FROM line_item)
        FROM result GROUP BY account, line_item""",
    "outlays_subtotals": """SELECT sum(amount) = (SELECT sum(amount) FROM outlays)
        FROM result GROUP BY level""",
    "top_line_items_per_account": """SELECT sum(amount) = (
            SELECT sum(amount) FROM outlays
            WHERE category = account AND fiscal_year = result.fiscal_year)
        FROM result GROUP BY account, fiscal_year""",
    "outlays_variance_bridge": """SELECT current_total
        = prior_total + new_items + ended_items + increases + decreases FROM result""",
    "statements_drill_across": """SELECT sum(net_cost) = (SELECT sum(amount) FROM revenues)
        AND sum(result.outlays) = (SELECT sum(amount) FROM outlays) FROM result""",
    "layer_amount_reconciliation": """SELECT
        bronze_total = invalid_amount + duplicate_amount + silver_total FROM result""",
}


def assert_rows(result_df, expected):
    def format_value(value):
        if isinstance(value, (Decimal, float)):
            return f"{float(value):g}"
        return "-" if value is None else str(value).split()[0]

    expected_rows = [line.split() for line in expected.strip().splitlines()]
    assert [
        list(map(format_value, row)) for row in collect_sorted_rows(result_df)
    ] == expected_rows


def make_late_arriving_rows(rows, first_seq, delay):
    table = bronze(REVENUES, rows, first_seq)
    timestamps = pa.array([made_up.LOADED_AT + delay] * len(rows))
    return table.set_column(
        table.schema.get_field_index("_ingested_at"), "_ingested_at", timestamps
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **overrides):
        tables = {
            "bronze_revenues": bronze(REVENUES, NET_COST),
            "bronze_outlays": bronze(OUTLAYS, OPERATIONS),
            "bronze_cash_balance": bronze(CASH_BALANCE, POSITIONS),
            "agency_units": pa.table(UNITS),
        }
        return QUERIES[name](
            spark, made_up.write_data_dir(tmp_path, tables | overrides)
        )

    return run_query


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_rows(run, name):
    assert_rows(run(name), EXPECTED_RESULTS[name])


def test_trailing_total_excludes_rows_outside_twelve_month_window(run):
    rows = [
        ("2023-01-31", "2024", "X", "rent", "5"),
        ("2024-01-31", "2024", "X", "rent", "1"),
    ]
    result_df = run("trailing_twelve_months", bronze_outlays=bronze(OUTLAYS, rows))
    last_months_df = result_df.filter("period_start_date > '2023-11-01'")
    assert_rows(last_months_df, "X rent 2023-12-01 0 5 1 \n X rent 2024-01-01 1 1 1")


def test_items_outside_top_five_are_aggregated_into_one_row(run):
    costs = {"a": "9", "b": "-8", "c": "7", "d": "6", None: "2", "e": "2", "f": "-1"}
    rows = [("2024-01-31", "2024", "X", *item) for item in costs.items()]
    result_df = run("top_line_items_per_account", bronze_outlays=bronze(OUTLAYS, rows))
    assert_rows(result_df.filter("rank > 4"), "2024 X 5 e 2 1 \n 2024 X 6 - 1 2")


def test_profiles_count_nulls_and_blanks_and_break_ties(run):
    field_filter = (
        "field_name IN ('src_line_nbr', 'position_bil_amt', 'line_item_desc')"
    )
    expected = """
        cash_balance line_item_desc    6 2 0 1 1 a    4
        cash_balance position_bil_amt  6 0 0 6 2 -1   1
        outlays      line_item_desc    8 2 0 4 4 rent 3
        revenues     src_line_nbr     10 1 1 2 1 1    8"""
    assert_rows(run("column_profile").filter(field_filter), expected)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("totals_as_known_at", "2024 A 1 10 2 13 3 \n 2024 B 0 0 1 -13 -13"),
        (
            "late_arrival_triangle",
            "revenues 2024-09-01 1 1 10 10 0.333333 \n revenues 2024-09-01 3 2 -10 0 1",
        ),
    ],
)
def test_reports_handle_late_arriving_records(run, name, expected):
    lines = [("A", "1", "10"), ("A", "1", "99"), ("A", None, "3"), ("B", "1", "-13")]
    first_row, *late_rows = (("2024-09-30", "2024", *line) for line in lines)
    revenues = pa.concat_tables(
        [
            bronze(REVENUES, [first_row]),
            make_late_arriving_rows(late_rows, 2, timedelta(days=60)),
        ]
    )
    assert_rows(
        run(name, bronze_revenues=revenues, bronze_outlays=bronze(OUTLAYS, [])),
        expected,
    )


def test_detects_postings_outside_their_fiscal_year(run):
    costs = {
        "2023-09-30": "1",
        "2023-10-01": "4",
        "2024-09-30": "-2",
        "2024-10-01": "-3",
    }
    rows = [(day, "2024", "A", None, cost) for day, cost in costs.items()]
    revenues = bronze(REVENUES, [*rows, ("2020-01-01", "2024", "B", None, "0")])
    expected = "revenues 2024 A 0 1 -3 2 0.4 \n revenues 2024 B 0 0 0 1 -"
    assert_rows(run("out_of_period_postings", bronze_revenues=revenues), expected)


def test_refetched_page_counts_as_changed_only_if_records_differ(run):
    log = [
        response(1, make_page_body([{"a": "1", "b": "2"}]), page=1),
        response(2, make_page_body([{"b": "2", "a": "1", "c": None}], 9), page=1),
        response(3, make_page_body([{"a": "1"}]), page=2),
        response(4, make_page_body([{"a": "2"}, {}]), page=2),
        response(5, None, page=2, status=503),
    ]
    changes_df = run("refetched_page_changes", api_pages=responses(log))
    assert_rows(changes_df.drop("refetched_at"), "test revenues 2024 2 3 4 1 2")


@pytest.fixture(scope="module")
def with_entries(spark, small_dir):
    with duckdb.connect() as connection:
        for statement in (REVENUES, OUTLAYS):
            connection.register(
                statement.name, read_entries(spark, small_dir, statement).toArrow()
            )
        yield connection


@pytest.mark.parametrize("name", INVARIANTS)
def test_report_invariants_hold(spark, small_dir, with_entries, name):
    with_entries.register("result", QUERIES[name](spark, small_dir).toArrow())
    assert set(with_entries.sql(INVARIANTS[name]).fetchall()) == {(True,)}
