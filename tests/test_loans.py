"""Loan operators on small ledgers built here, odd rows included.

Every ledger row in this module is made up for the tests.
"""

from __future__ import annotations

import math

import pytest

from ledgerfleet.operators import loans as L
from ledgerfleet.operators import quality
from ledgerfleet.sources import LEDGER_SCHEMA, typed_loans

FIELDS = [f.name for f in LEDGER_SCHEMA.fields][1:]


def ledger(spark, rows):
    """Raw ledger rows: dicts of field -> text, every other field missing."""
    data = [(i, *[r.get(name) for name in FIELDS]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def test_four_row_portfolio_measures(spark):
    # The four-contract sample: decimal commas, one loan exactly 180 days late.
    raw = ledger(
        spark,
        [
            {"rate_pct": "4,87", "days_late": "332", "term": "6", "principal": "1800,2514", "total_due": "2200", "outstanding": "1300"},
            {"rate_pct": "5", "days_late": "0", "term": "12,6", "principal": "4500,3356", "total_due": "8000", "outstanding": "0"},
            {"rate_pct": "4,3", "days_late": "30", "term": "10", "principal": "400,0023", "total_due": "600", "outstanding": "0"},
            {"rate_pct": "4,4", "days_late": "180", "term": "6", "principal": "700,1245", "total_due": "900", "outstanding": "0"},
        ],
    )
    assert [r.term for r in L.column_values(raw).orderBy("row_index").collect()] == ["6", "12,6", "10", "6"]
    rates = [r.rate_pct for r in L.normalize_decimals(raw).orderBy("row_index").collect()]
    assert rates == [4.87, 5.0, 4.3, 4.4]
    summary = L.portfolio_summary(typed_loans(raw)).first()
    assert summary.avg_ticket == pytest.approx(1850.17845, abs=1e-9)
    assert summary.avg_rate_pct == 4.8738
    assert summary.avg_term == 10.23
    assert (summary.bad_loans, summary.good_loans) == (1, 3)
    typed = typed_loans(raw)
    assert L.average_ticket(typed).first().avg_ticket == pytest.approx(1850.17845, abs=1e-9)
    assert L.weighted_rate(typed).first().avg_rate_pct == 4.8738
    assert L.weighted_term(typed).first().avg_term == 10.23
    assert {r.bad: r.loan_count for r in L.bad_counts(typed).collect()} == {1: 1, 0: 3}


def test_flags_loss_and_score_edge_cases(spark):
    # (days_late, total_due, outstanding, company_debt) -> (bad, loss, new_score)
    cases = [
        ("180", "1000", "900", "0", 0, 0, 99),
        ("181", "1000", "500", "0", 1, 0, 99),
        ("181", "1000", "501", "0", 1, 1, 102),
        ("200", "1000", "1500", "100", 1, 2, 128),
        ("180.9", "1000", "900", "0", 0, 1, 102),
        ("0", "1000", "0", "50000", 0, 0, 1000),
        ("0", "1000", "0", "-500", 0, 0, 0),
        ("300", "1000", "900", None, 1, 1, 0),
        ("300", "0", "900", "0", 1, None, None),
        (None, "1000", "900", "0", None, 0, None),
        ("abc", "1000", "900", "0", None, 0, None),
    ]
    raw = ledger(
        spark,
        [{"days_late": d, "total_due": t, "outstanding": o, "company_debt": c, "segment": "x"} for d, t, o, c, *_ in cases],
    )
    report = L.score_report(typed_loans(raw)).orderBy("row_index").collect()
    got = [(r.bad, r.loss, r.new_score) for r in report]
    assert got == [tuple(c[4:]) for c in cases]


def test_blank_and_partial_rows(spark):
    raw = ledger(
        spark,
        [
            {},  # blank: every field missing
            {"principal": "NA", "segment": "", "term": "<NA>"},  # blank: only missing tokens
            {"principal": " ", "segment": "Retail"},  # kept: a space is present
            {"principal": "100", "rate_pct": "4"},
            {"principal": "100", "rate_pct": None},
        ],
    )
    kept = [r.row_index for r in L.drop_blank_rows(raw).orderBy("row_index").collect()]
    assert kept == [2, 3, 4]
    typed = typed_loans(raw).orderBy("row_index").collect()
    assert typed[0].principal is None and typed[0].segment == "Retail"
    summary = L.portfolio_summary(typed_loans(raw)).first()
    # A loan with no rate stays in the divisor: (100*4 + 0) / 200.
    assert summary.avg_rate_pct == 2.0


def test_loss_ratio_and_reclassification(spark):
    raw = ledger(
        spark,
        [
            {"days_late": "200", "outstanding": "100", "total_due": "1000", "segment": " Retail "},
            {"days_late": "200", "outstanding": "10", "total_due": "1000", "segment": "retail"},
            {"days_late": "10", "outstanding": "500", "total_due": "1000", "segment": "RETAIL"},
            {"days_late": "10", "outstanding": "500", "total_due": "1000", "segment": None},
        ],
    )
    loans = typed_loans(raw)
    rows = {r.segment: r for r in L.loss_ratio_by(loans, L.normalized_segment().alias("segment")).collect()}
    assert rows["retail"].loan_count == 3
    assert rows["retail"].loss_ratio == pytest.approx(110 / 3000)
    assert rows[None].bad_outstanding == 0.0
    r = L.reclassify_by_loss(loans).first()
    assert (r.bad_before, r.good_before, r.bad_after, r.good_after) == (2, 2, 0, 4)


def test_score_validation_bands_both_scores(spark):
    raw = ledger(
        spark,
        [
            {"days_late": "0", "company_debt": "1000", "prior_score": "150", "total_due": "10"},
            {"days_late": "400", "company_debt": "0", "prior_score": "999", "total_due": "10", "outstanding": "5"},
            {"days_late": None, "company_debt": "0", "prior_score": None},
        ],
    )
    rows = {(r.score_name, r.band): r for r in L.score_validation(typed_loans(raw)).collect()}
    assert set(rows) == {("new_score", 1), ("new_score", 2), ("prior_score", 1), ("prior_score", 9)}
    assert rows[("new_score", 2)].bad_rate == 1.0
    assert rows[("prior_score", 9)].loss_ratio == 0.5


def test_duplicate_contracts_and_quality_report(spark):
    row = {"principal": "1,5", "segment": "Retail", "contract_date": "01/02/2020"}
    raw = ledger(spark, [row, {}, row, {"principal": "abc"}, row, dict(row, segment="Retail ")])
    dups = quality.loan_duplicate_contracts(raw).collect()
    assert [(d.first_row_index, d.copies, d.row_indexes) for d in dups] == [(0, 3, [0, 2, 4])]
    report = {r.column_name: r for r in quality.loan_quality_report(raw).collect()}
    assert len(report) == 13
    assert report["principal"].rows == 6
    assert report["principal"].missing == 1
    assert report["principal"].unparseable == 1
    assert report["segment"].unparseable == 0
    assert report["term"].blank_lines == 1


def test_contract_month_needs_a_real_date(spark):
    raw = ledger(
        spark,
        [
            {"contract_date": "06/08/2021", "principal": "1"},
            {"contract_date": "31/02/2021", "principal": "1"},
            {"contract_date": "2021-08-06", "principal": "1"},
            {"contract_date": "6/8/2021", "principal": "1"},
        ],
    )
    months = [r[0] for r in typed_loans(raw).orderBy("row_index").select(L.contract_month()).collect()]
    assert months == ["2021-08", None, None, None]


def test_huge_days_late_does_not_overflow(spark):
    raw = ledger(spark, [{"days_late": "1e300", "company_debt": "0", "total_due": "1", "outstanding": "0"}])
    r = L.score_report(typed_loans(raw)).first()
    assert (r.bad, r.loss, r.new_score) == (1, 0, 1000)
    assert not math.isnan(r.days_late)
