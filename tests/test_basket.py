"""Partner products against counting every pair; the small sales are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from quarry.operators.basket import also_bought
from quarry.plans import jobs
from quarry.sources.tables import read_table


def expected(sales, k=5):
    baskets = defaultdict(set)
    for client, product in sales:
        if client is not None and product is not None:
            baskets[client].add(product)
    counts = defaultdict(Counter)
    for products in baskets.values():
        for p in products:
            counts[p].update(products - {p})
    return {
        (p, rank, other, n)
        for p, others in counts.items()
        for rank, (other, n) in enumerate(
            sorted(others.items(), key=lambda o: (-o[1], o[0]))[:k], start=1
        )
    }


@pytest.mark.parametrize("paired_products", [0, 3, 6, 200])
def test_large_clients_count_like_all_others(spark, paired_products):
    rng = random.Random(paired_products)
    sales = [(f"c{rng.randrange(12)}", f"p{rng.randrange(25)}") for _ in range(70)]
    sales += [(till, f"p{n}") for till in ("till", "web") for n in range(0, 30, 1 + (till == "web"))]
    sales += [(None, "p1"), ("c1", None), ("", "p2"), ("", ""), ("alone", "only"), *sales[:9]]
    df = spark.createDataFrame(sales, "client_id string, product_id string")
    got = [tuple(r) for r in also_bought(df, 4, paired_products).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(sales, 4)


def test_no_sales(spark):
    assert also_bought(spark.createDataFrame([], "client_id string, product_id string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_also_bought_job(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sales = read_table(spark, root, "sale_records").select("client_id", "product_id").collect()
    got = [tuple(r) for r in jobs.also_bought(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected([tuple(r) for r in sales])
