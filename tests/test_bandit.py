"""The send plan follows the chance that an offer is best, on segments made up here."""

from __future__ import annotations

from collections import Counter

import numpy as np

from offerlens import schemas
from offerlens.plans import bandit


def test_offers_go_out_by_their_chance_of_being_best(spark):
    seen = {("F", 34, "a"): (40, 22), ("F", 31, "b"): (30, 15), ("F", 30, "gone"): (50, 50), ("M", None, "c"): (5, 5)}
    dataset = [(g, age, o, int(i < c)) for (g, age, o), (n, c) in seen.items() for i in range(n)]
    profiles = [(f"f{i}", "F", 30 + i % 10, None, 1.0) for i in range(3000)] + [(f"m{i}", "M", None, None, None) for i in range(1000)] + [("new", "O", 90, None, 1.0)]
    tables = (
        spark.createDataFrame(profiles, schemas.CLEAN_PROFILES),
        spark.createDataFrame(dataset, "gender string, age long, offer_id string, target int"),
        spark.createDataFrame([(o, "bogo", 5, 5, 3.0, ["email"]) for o in "cab"], schemas.OFFER_CATALOG),
    )
    plan = {r.account_id: r.offer_id for r in bandit.send_plan(*tables).collect()}
    assert len(plan) == 4001 and plan["new"] in "abc"
    assert plan == {r.account_id: r.offer_id for r in bandit.send_plan(*(t.repartition(7) for t in tables)).collect()}
    r = np.random.default_rng(0)
    for segment, m, beliefs in (("f", 3000, [(23, 19), (16, 16), (1, 1)]), ("m", 1000, [(1, 1), (1, 1), (6, 1)])):
        best = np.bincount(np.argmax([r.beta(*b, 200_000) for b in beliefs], axis=0), minlength=3) / 200_000
        sent = Counter(o for a, o in plan.items() if a.startswith(segment))
        for offer, p in zip("abc", best, strict=True):
            assert abs(sent[offer] - m * p) <= 5 * np.sqrt(m * p * (1 - p)) + 5
