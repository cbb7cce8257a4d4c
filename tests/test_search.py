"""Score searches against brute-force computations on small loan sets built here.

The loans are random and made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random

import pytest

from ledgerfleet.operators import search
from ledgerfleet.sources import LEDGER_SCHEMA, typed_loans

FIELDS = [f.name for f in LEDGER_SCHEMA.fields][1:]


def random_ledger(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        days = rng.choice([0, 30, 180, 180.4, 181, 250, 400, 1200, None])
        debt = rng.choice([None, 0.0, 150.0, 900.0, 3000.0, -50.0, rng.uniform(0, 5000)])
        total = rng.choice([1000.0, 0.0, 500.0])
        outstanding = rng.choice([0.0, 250.0, 500.0, 600.0, 1600.0])
        record = dict.fromkeys(FIELDS)
        record.update(
            days_late=None if days is None else str(days),
            company_debt=None if debt is None else str(debt),
            total_due=str(total),
            outstanding=str(outstanding),
            principal="1000",
        )
        rows.append((i, *[record[f] for f in FIELDS]))
    return typed_loans(spark.createDataFrame(rows, LEDGER_SCHEMA))


def _python_scores(loans, weights):
    """Bad, loss and bounded score per loan, computed in plain Python."""
    out = []
    for r in loans:
        d, c, t, o = r.days_late, r.company_debt, r.total_due, r.outstanding
        bad = None if d is None else int(math.trunc(d) > 180)
        if d is not None and d > 180:
            loss = None if (t is None or o is None or t == 0) else int(round(o / t))
        else:
            loss = 0
        if bad is None or loss is None:
            score = None
        elif c is None:
            score = 0
        else:
            w1, w2, w3 = weights
            raw = w1 * d + w2 * c + w3 * float(loss)
            score = int(math.trunc(min(1000.0, max(0.0, raw))))
        out.append((bad, loss, score))
    return out


def test_cutoff_search_matches_brute_force(spark):
    loans = random_ledger(spark, 300, seed=3)
    rows = loans.collect()
    scored = [(b, s) for b, _, s in _python_scores(rows, (0.55, 0.12, 3.3)) if b is not None and s is not None]
    bads = sum(1 for b, _ in scored if b == 1)
    goods = len(scored) - bads
    best = None
    for c in range(0, 1001):
        ba = sum(1 for b, s in scored if b == 1 and s >= c)
        ga = sum(1 for b, s in scored if b == 0 and s >= c)
        ks = ba / bads - ga / goods
        if best is None or ks > best[3] + 1e-15:
            best = (c, ba, ga, ks)
    got = search.score_cutoff_search(loans).first()
    assert (got.cutoff, got.bad_above, got.good_above) == best[:3]
    assert got.ks == pytest.approx(best[3])


def test_weight_search_matches_brute_force_on_a_small_grid(spark):
    loans = random_ledger(spark, 200, seed=5)
    rows = loans.collect()
    delay, debt, loss_steps = [1, 7, 20], [0, 3, 30], [0, 4, 10]
    best = None
    for k, j, m in itertools.product(delay, debt, loss_steps):
        scored = [(l, s) for b, l, s in _python_scores(rows, (k / 20, j / 100, m / 2)) if b is not None and l is not None]
        pos = [s for l, s in scored if l >= 1]
        neg = [s for l, s in scored if l < 1]
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        auc = wins / (len(pos) * len(neg))
        if best is None or auc > best[3] + 1e-12:
            best = (k / 20, j / 100, m / 2, auc)
    got = search.score_weight_search(loans, delay, debt, loss_steps).first()
    assert (got.delay_weight, got.debt_weight, got.loss_weight) == best[:3]
    assert got.auc == pytest.approx(best[3])


def _pav_brute_force(bands):
    """Pool adjacent violators by repeated merging of the first violating pair."""
    blocks = [[b, b, n, k] for b, n, k in bands]
    changed = True
    while changed:
        changed = False
        for i in range(len(blocks) - 1):
            a, b = blocks[i], blocks[i + 1]
            if a[3] / a[2] > b[3] / b[2]:
                blocks[i : i + 2] = [[a[0], b[1], a[2] + b[2], a[3] + b[3]]]
                changed = True
                break
    return [tuple(b) for b in blocks]


def test_monotone_bands_match_brute_force(spark):
    loans = random_ledger(spark, 400, seed=11)
    rows = loans.collect()
    counts = {}
    for b, _, s in _python_scores(rows, (0.55, 0.12, 3.3)):
        if b is None or s is None:
            continue
        band = s // 100
        n, k = counts.get(band, (0, 0))
        counts[band] = (n + 1, k + b)
    expected = _pav_brute_force(sorted((band, n, k) for band, (n, k) in counts.items()))
    got = search.monotone_score_bands(loans).orderBy("band_from").collect()
    assert [(r.band_from, r.band_to, r.loan_count, r.bad_count) for r in got] == expected
    rates = [r.bad_rate for r in got]
    assert rates == sorted(rates)
