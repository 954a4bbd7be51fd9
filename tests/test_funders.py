"""Test per-funder facility terms, availability, deficiency cure plans and report delivery."""

import csv
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from pledgebook.plans.delivery import DEFAULT_HEADINGS, funder_report_delivery
from pledgebook.portfolio.availability import facility_availability
from pledgebook.portfolio.cure import deficiency_cure_plan
from pledgebook.sinks.funder_delivery import Layout
from pledgebook.sql import expand_subqueries, load_statement
from tests.building import (
    drawing,
    facility,
    lease,
    metric,
    make_valued_tables,
    make_tables_with_amounts,
)
from tests.comparing import (
    assert_matches_sql,
    collect_by_key,
    collect_sorted_rows,
    run_sql,
)
from tests.odd_books import EDGE_CASE_TEXTS

AGED_POOL_SQL = """
    SELECT lease_id, funder, cents, ltv, life, coalesce(days_past_due, 0) AS days_past_due,
           coalesce('name ' || lessee, 'lease ' || lease_id) AS lessee
    FROM {{pooled_leases}}
    LEFT JOIN (SELECT lease_id, days_past_due FROM {{arrears_aging}}) USING (lease_id)
    WHERE cents > 0"""


def test_availability_matches_hand_computed_values(spark, folder_of):
    funders = {1: "North", 2: "South", 3: None}
    facilities = [
        facility(1, advance_rate=0.1),
        facility(3, effective_from="2023-11-30", advance_rate=0.8),
        facility(2, effective_from="2023-11-30", advance_rate=0.2),
        facility(4, effective_from="2023-12-01", advance_rate=0.3),
        facility(5, effective_from=None, advance_rate=0.4),
        facility(6, "South", lessee_limit=0.25),
        facility(7, None),
    ]
    drawings = [
        drawing(1, 1723.33, currency="MXN"),
        drawing(2, 500),
        drawing(3, -200),
    ] * 2
    drawings += [drawing(4, value_date="2023-12-01"), drawing(5, status="Settled")]
    drawings += [drawing(6, 250, "South", currency="mxn"), drawing(7, None, "West")]
    tables = make_tables_with_amounts(
        *((lease(n, funder=funder), 1000) for n, funder in funders.items())
    )
    data_dir = folder_of(**tables, facilities=facilities, drawings=drawings)
    assert collect_sorted_rows(facility_availability(spark, data_dir)) == [
        (None, 0, 0, 0, 0, 0, None),
        ("North", 800, 3, 400, 400, 0, 0.5),
        ("South", 125, 1, 250, 0, 125, 2),
        ("West", 0, 1, 0, 0, 0, None),
    ]


def is_eligible(row, terms):
    limits = (
        (row[name], terms[f"max_{name}"]) for name in ("days_past_due", "ltv", "life")
    )
    return all(
        limit is None or (value is not None and value <= limit)
        for value, limit in limits
    )


def compute_deficiency(rows, terms, drawn):
    def round_to_cents(amount):
        return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)

    exposures = Counter()
    for row in rows:
        exposures[row["lessee"]] += row["cents"] * is_eligible(row, terms)
    cap = round_to_cents(
        exposures.total()
        * (1 if terms["lessee_limit"] is None else terms["lessee_limit"])
    )
    borrowing_base = round_to_cents(
        sum(min(x, cap) for x in exposures.values()) * (terms["advance_rate"] or 0)
    )
    return float(max(round_to_cents(drawn) - borrowing_base, 0))


def assert_valid_plan(spark, data_dir):
    """Assert each proposed lease is needed and no unassigned one reduces a deficiency; return the plan."""
    pool = run_sql(data_dir, expand_subqueries(AGED_POOL_SQL)).to_pylist()
    positions = run_sql(data_dir, load_statement("facility_availability")).to_pylist()
    drawn_by_funder = {row["funder"]: row["drawn"] for row in positions}
    unpledged = [row for row in pool if row["funder"] in (None, "Own Book")]
    plan_df = deficiency_cure_plan(spark, data_dir)
    plan = collect_by_key(
        plan_df, "lease_id", "pledge_to", "deficiency_before", "deficiency_after"
    )
    assert plan.keys() == {row["lease_id"] for row in unpledged}
    for terms in run_sql(data_dir, load_statement("terms_in_force")).to_pylist():
        funder = terms["funder"]
        pledged = [row for row in pool if row["funder"] == funder]
        proposed, unassigned = (
            [r for r in unpledged if plan[r["lease_id"]][0] == target]
            for target in (funder, None)
        )
        drawn = drawn_by_funder.get(funder, 0)
        before, after = compute_deficiency(pledged, terms, drawn), compute_deficiency(
            pledged + proposed, terms, drawn
        )
        for row in proposed:
            assert plan[row["lease_id"]] == (funder, before, after)
            assert (
                compute_deficiency(
                    pledged + [r for r in proposed if r != row], terms, drawn
                )
                > after
            )
        assert all(
            compute_deficiency([*pledged, *proposed, row], terms, drawn) == after
            for row in unassigned
        )
    return plan


def test_cure_plan_is_valid_for_sample_data(spark, sample_dir):
    assert any(
        pledge_to for pledge_to, _, _ in assert_valid_plan(spark, sample_dir).values()
    )


def test_cure_plan_is_valid_and_order_independent_with_tight_lessee_limits(
    spark, folder_of
):
    rng = Random(3)
    funders = ["North", "South", "West", None, *["Own Book"] * 6]
    rows = [
        (
            lease(
                n,
                funder=rng.choice(funders),
                leasename=rng.choice("AAABBCDEFG"),
                duration=n,
            ),
            rng.choice([0.01, 0.03, 40, 100, 250, 900]),
        )
        for n in range(120)
    ]
    facilities = [facility(1, lessee_limit=0.1), facility(2, "South", lessee_limit=0.3)]
    facilities += [
        facility(3, "West", lessee_limit=0.05, max_life=5),
        facility(4, "East"),
    ]
    drawings = [drawing(1, 5000), drawing(2, 2900, "South"), drawing(3, 900, "West")]
    original_dir, reversed_dir = (
        folder_of(
            **make_tables_with_amounts(*ordered_rows),
            facilities=facilities,
            drawings=drawings,
        )
        for ordered_rows in (rows, rows[::-1])
    )
    plan = assert_valid_plan(spark, original_dir)
    deficiencies = {funder: after for funder, _, after in plan.values()}
    assert deficiencies["North"] == deficiencies["South"] == 0 < deficiencies["West"]
    assert assert_valid_plan(spark, reversed_dir) == plan


def test_empty_input_produces_no_plan_or_files(spark, empty_dir):
    assert deficiency_cure_plan(spark, empty_dir).collect() == []
    assert funder_report_delivery(spark, empty_dir).collect() == []


@pytest.mark.parametrize("books", ["sample_dir", "odd_dir"])
def test_delivery_control_totals_match_valuation(spark, request, books):
    data_dir = request.getfixturevalue(books)
    manifest_df = funder_report_delivery(spark, data_dir).drop("file_name", "headings")
    assert_matches_sql(manifest_df, data_dir, load_statement("delivery_controls"))


def test_writes_one_file_per_funder_in_its_layout(spark, folder_of, tmp_path):
    funder_report_delivery(
        spark, folder_of(**make_valued_tables(lease(funder="Gone"))), str(tmp_path)
    )
    leases = [lease(n, equipmenttype=text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    leases += [
        lease(50 + n, funder=name) for n, name in enumerate(["north", "", None, "../ñ"])
    ]
    tables = make_valued_tables(*leases)
    tables["metrics"].append(metric(50))
    layouts = {
        "North": Layout((("equipment_type", 'Año, "tipo"'), ("lease_id", "No.")))
    }
    manifest_df = funder_report_delivery(
        spark, folder_of(**tables), str(tmp_path), layouts=layouts
    )
    assert collect_by_key(
        manifest_df, "funder", "headings", "report_rows", "leases", "control_total"
    ) == {
        "North": (
            layouts["North"].headings,
            len(EDGE_CASE_TEXTS),
            len(EDGE_CASE_TEXTS),
            None,
        ),
        "north": (DEFAULT_HEADINGS, 2, 1, 232),
        None: (DEFAULT_HEADINGS, 2, 2, 232),
        "../ñ": (DEFAULT_HEADINGS, 1, 1, 116),
    }
    month_dir = tmp_path / "deliveries" / "2023-11"
    file_names = collect_by_key(manifest_df, "funder", "file_name")
    assert set(month_dir.rglob("*.csv")) == {
        month_dir / name for name in file_names.values()
    }
    with (month_dir / file_names["North"]).open(newline="", encoding="utf-8") as file:
        texts = {
            int(record["No."]): record['Año, "tipo"'] for record in csv.DictReader(file)
        }
    assert texts == dict(enumerate(EDGE_CASE_TEXTS))


@pytest.mark.parametrize(
    "fields", [(), (("balance", "A"),), (("draw", "A"), ("ltv", "a")), (("draw", ""),)]
)
def test_rejects_invalid_layout(fields):
    with pytest.raises(ValueError):
        Layout(fields)
