"""Settlement jobs against a brute-force Python version over the same fact rows."""

import math
from collections import defaultdict
from decimal import Decimal

import pytest

from marketlens.operators import settlement as ops
from marketlens.plans.common import settlement_fact, store
from marketlens.schemas import SETTLEMENT_MEASURES, SUMMARY_POOLS


def _eq(a, b):
    return a == b or (a is None and b is None)


def _classify(facts, rules):
    out = []
    for f in facts:
        specific = any(_eq(r["country"], f["country"]) and _eq(r["type"], f["type"])
                       and _eq(r["description"], f["description"]) and r["description"] != "1"
                       for r in rules)
        key = f["description"] if specific else "1"
        for r in rules:
            if _eq(r["country"], f["country"]) and _eq(r["type"], f["type"]) \
                    and _eq(r["description"], key):
                out.append((f, r["transaction_type"]))
    return out


def _first_by(cat, key):
    best = {}
    for row in sorted(cat, key=lambda r: r["ord"]):
        best.setdefault(row[key], row)
    return {k: v["model_no"] for k, v in best.items() if v["model_no"] is not None}


def _add(acc, k, v):
    if v is not None:
        acc[k] = acc.get(k, Decimal(0)) + v


def brute_force_summary(facts, rules, cat):
    by_sku, by_asin = _first_by(cat, "sku"), _first_by(cat, "asin")

    def model(sku):
        return by_sku.get(sku) or by_asin.get(sku) or sku

    rollup, pools, after = defaultdict(dict), defaultdict(dict), defaultdict(dict)
    for f, tt in _classify(facts, rules):
        c, a, sku = f["country"], f["account"], f["sku"]
        if sku is None:
            pool = "fba_shipping" if tt in ("Order", "调整") else (tt or "").replace("-", "_")
            _add(pools[(c, a)], pool, f["total"])
            pools[(c, a)].setdefault(pool, Decimal(0))
            continue
        key = (c, a, model(sku))
        if tt in ("Order", "其他-税费"):
            terms = [f["product_sales"], f["shipping_credits"], f["gift_wrap_credits"]]
            if c == "JP":
                terms += [f["points_fees"], f["other"]]
            ot = None if any(t is None for t in terms) else sum(terms)
            sa = None if ot is None or f["promotional_rebates"] is None \
                else ot + f["promotional_rebates"]
            acc = rollup[key]
            for m in SETTLEMENT_MEASURES:
                _add(acc, m, f[m])
            _add(acc, "order_total", ot)
            _add(acc, "sales_amount", sa)
        elif tt == "退款":
            acc = after[key]
            for m in ("product_sales", "shipping_credits", "points_fees", "gift_wrap_credits",
                      "promotional_rebates"):
                _add(acc, "refund", f[m])
            _add(acc, "refund_sales_tax", f["product_sales_tax"])
            _add(acc, "refund_withheld_tax", f["marketplace_withheld_tax"])
        elif tt == "调整":
            acc = after[key]
            _add(acc, "adjustment", f["total"])
            _add(acc, "adjustment", f["other"])
    for key in after:
        after[key].setdefault("refund", Decimal(0))
    totals = defaultdict(Decimal)
    for (c, a, _), acc in rollup.items():
        totals[(c, a)] += acc.get("sales_amount", Decimal(0))
    out = {}
    for key in set(rollup) | set(after):
        c, a, _ = key
        o, r = rollup.get(key, {}), after.get(key, {})
        row = {m: o.get(m, Decimal(0)) for m in ("order_total", "sales_amount") + SETTLEMENT_MEASURES}
        row["product_sales_tax"] += r.get("refund_sales_tax", Decimal(0))
        row["marketplace_withheld_tax"] += r.get("refund_withheld_tax", Decimal(0))
        s = totals.get((c, a), Decimal(0))
        for column, pool in SUMMARY_POOLS:
            amount = pools.get((c, a), {}).get(pool)
            share = 0.0
            if key in rollup and amount is not None and s != 0:
                share = float(row["sales_amount"]) * float(amount) / float(s)
            row[column] = share
        row["refund"] = r.get("refund", Decimal(0))
        row["adjustment"] = r.get("adjustment", Decimal(0))
        out[key] = row
    return out


def _records(df):
    return [{k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in r.asDict().items()}
            for r in df.collect()]


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01"])
def test_summary_matches_brute_force(spark, data_dir, folder_name):
    import os
    st = store(spark, os.path.join(data_dir, folder_name))
    fact = settlement_fact(st)
    facts, rules, cat = _records(fact), _records(st.txn_rules), _records(st.product_codes)
    expected = brute_force_summary(facts, rules, cat)
    got = {(r.country, r.account, r.model_no): r.asDict()
           for r in ops.settlement_summary(ops.SettlementCube(fact, st.txn_rules,
                                                              st.product_codes)).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for col, value in row.items():
            if isinstance(value, float):
                assert got[key][col] == pytest.approx(value, rel=1e-9, abs=1e-9), (key, col)
            else:
                assert got[key][col] == value, (key, col)
