"""Request unpacking on the real request tables against a plain-Python reading of the rules."""

from __future__ import annotations

import json

import pytest

from revrec.functions import requests as req
from revrec.sources import tables


def brute_pairs(payload: str):
    try:
        body = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    customers, products = body.get("customer_id"), body.get("product_id")
    if not isinstance(customers, list) or not isinstance(products, list):
        return None
    if not all(isinstance(c, int) and not isinstance(c, bool) and -2**63 <= c < 2**63 for c in customers):
        return None
    if not all(isinstance(p, str) for p in products):
        return None
    if len(customers) == 1 and len(products) != 1:
        customers = customers * len(products)
    elif len(products) == 1 and len(customers) != 1:
        products = products * len(customers)
    if len(customers) != len(products):
        return None
    return list(zip(customers, products))


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_unpack_matches_python_json(spark, request, which):
    requests = tables.score_requests(spark, request.getfixturevalue(which))
    want = {}
    for r in requests.collect():
        pairs = brute_pairs(r["payload"])
        for pos, (c, p) in enumerate(pairs or []):
            want[(r["request_id"], pos)] = (c, p)
    got = {(r["request_id"], r["pos"]): (r["customer_id"], r["product_id"])
           for r in req.unpack_requests(requests).collect()}
    assert got == want
