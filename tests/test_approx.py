"""Approximate jobs against exact answers, within their stated error."""

from __future__ import annotations

import math

from basketry.plans import exploration as ex
from tests.oracle import data_dir, duck


def test_approx_unique_users_within_bound(spark):
    base = data_dir("sf0.01")
    got = {r.product_id: r.approx_unique_users for r in ex.approx_product_unique_users(spark, base).collect()}
    exact = dict(
        duck(base).execute(
            "SELECT l.product_id, count(DISTINCT o.user_id) FROM order_products_prior l JOIN shop_orders o USING (order_id) "
            "WHERE l.product_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for product, n in exact.items():
        limit = 1 if n <= 20 else 0.05 * n
        assert abs(got[product] - n) <= limit, (product, got[product], n)


def test_basket_quantiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    sizes = sorted(
        r[0]
        for r in duck(base).execute(
            "SELECT count(DISTINCT product_id) FROM order_products_prior WHERE product_id IS NOT NULL GROUP BY order_id"
        ).fetchall()
    )
    n = len(sizes)
    for row in ex.approx_basket_size_quantiles(spark, base).collect():
        target = math.ceil(row.quantile * n)
        ranks = [i + 1 for i, v in enumerate(sizes) if v == row.basket_size]
        assert ranks, row
        assert min(abs(r - target) for r in ranks) <= 0.01 * n, row
