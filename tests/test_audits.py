"""Test that audits detect data quality issues injected into stored tables."""

from almoner.operators import audits
from tests.support.records import make_amount_rows, values


def test_constraint_violations_are_counted_per_column(build):
    donors = [
        {"donor_id": 1, "name": ""},
        {"donor_id": 1, "phone": "9" * 31},
        {"donor_id": None, "phone": "9" * 30},
    ]
    audit_df = audits.audit_column_constraints(build(donor=donors))
    assert audit_df.count() == 70
    violations_df = audit_df.where("missing_rows + too_large_rows + repeated_rows > 0")
    columns = ("column_name", "missing_rows", "too_large_rows", "repeated_rows")
    assert values(violations_df, *columns, by="column_name") == [
        ("donor_id", 1, 0, 1),
        ("name", 1, 0, 0),
        ("phone", 0, 1, 0),
    ]


def test_max_children_excludes_orphan_rows(build):
    staff = [{"ngo_id": ngo_id} for ngo_id in (1, 1, 9, 9, 9)]
    audit_df = audits.audit_foreign_keys(build(ngo=[{}, {}], staff=staff))
    assert audit_df.count() == 11
    columns = ("child_rows", "orphan_rows", "childless_parents", "max_children")
    assert values(audit_df.where("child_table = 'staff'"), *columns) == [(5, 3, 1, 2)]


def test_row_can_violate_multiple_rules(build):
    tables = build(
        projects=[{"budget": "0.01"}],
        expenses=make_amount_rows("0.02"),
        donation=make_amount_rows(0),
        event_volunteers=[{}, {}],
    )
    assert values(
        audits.audit_business_rules(tables), "rule", "row_key", "measure", by="rule"
    ) == [
        ("GIFT_NOT_POSITIVE", 1, "0.00"),
        ("GIFT_NO_DATE", 1, None),
        ("GIFT_NO_STATUS", 1, None),
        ("PAIR_REPEATED", 2, None),
        ("PROJECT_OVER_CAP", 1, "0.02"),
    ]


def test_duplicates_must_match_on_all_non_key_columns(build):
    donations = [
        {"status": "A"},
        {"payment_method": "A"},
        {"status": "A"},
        {"status": "a"},
    ]
    duplicates_df = audits.find_duplicate_records(build(donation=donations))
    assert values(duplicates_df, *duplicates_df.columns) == [("donation", 3, 1, 2)]
