"""Tests for entity resolution on borrower names. All firms are fictional."""

from collections import defaultdict

from lendwright.operators.borrowers import link_firms
from lendwright.plans.exposure import link_borrower_names
from tests.builders import make_loan, make_loans_df, read_table_rows

FIRM_NAME_VARIANTS = [
    [
        "Alder Tile & Stone LLC",
        " ALDER TILE AND STONE, INC.\xa0",
        "The Alder Tile&Stone Co., L.L.C.",
        'Alder Tile & Stone dba "Floors, Too"',
        "Alder\nTile  & Stone; also Birch Café; also Cedar Inn",
        "Alder Tile & Stone, Inc.\nc/o Cedar Inn",
        "Floors Too",
    ],
    ["Birch Café", "BIRCH CAFE LTD", "Birch Cafe\N{COMBINING ACUTE ACCENT} Inc"],
    ["O'Dell Phở House", "ODell Pho House Corp.", "O-Dell PhoHouse"],
    ["山田 食堂", "山田 食堂 Co."],
    ["山本 食堂"],
    ["Alder Tile"],
    ["Elder Tile & Stone LLC"],
    # A trade name shared by two franchisees is ambiguous, so it links to neither.
    ["Fir Foods LLC d/b/a Quick Bite", "Fir Foods"],
    ["Gum Foods LLC d/b/a Quick Bite"],
    ["Quick Bite"],
    # A trade name that matches another firm's registered name does not create a link.
    ["Hazel Holdings dba Cedar Inn"],
    ["Cedar Inn, Inc.", "Cedar Inn"],
    ["Unknown Borrower"],
    ["Unknown Borrower"],
    [" N/A"],
    [" N/A"],
    ["  "],
    ["LLC"],
]


def test_links_name_variants_without_merging_distinct_firms(spark):
    loans = [
        make_loan(
            100 * firm_idx + i, borr_name=name, status="current" if i else "default"
        )
        for firm_idx, variants in enumerate(FIRM_NAME_VARIANTS)
        for i, name in enumerate(variants)
    ]
    rows = link_firms(make_loans_df(spark, loans)).collect()
    assert len(rows) == len(loans)
    for row in rows:
        firm_idx = row.loan_id // 100
        loan_count = len(FIRM_NAME_VARIANTS[firm_idx])
        assert (row.firm_id, row.firm_loans) == (
            100 * firm_idx,
            loan_count,
        ), row.borr_name
        assert (row.firm_amount, row.firm_open_amount) == (
            loan_count * 1e5,
            (loan_count - 1) * 1e5,
        )


def test_linking_preserves_all_loans_and_maps_equal_names_to_one_firm(spark, small_dir):
    rows = link_borrower_names(spark, small_dir).collect()
    loan_book = read_table_rows(small_dir, "loan_book")
    assert sorted(row.loan_id for row in rows) == sorted(
        row["loan_id"] for row in loan_book
    )
    firm_ids_by_name = defaultdict(set)
    for row in rows:
        if row.firm_name:
            firm_ids_by_name[row.borr_name.strip().upper()].add(row.firm_id)
    assert all(len(ids) == 1 for ids in firm_ids_by_name.values())
    assert len(set().union(*firm_ids_by_name.values())) < len(firm_ids_by_name)
