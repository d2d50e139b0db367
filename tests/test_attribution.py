"""Revenue attribution and uplift against plain loops, on rows made up here and on sample tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from math import sqrt

import pytest

from offerlens import schemas
from offerlens.plans import attribution, ingest
from offerlens.sources import tables

RECEIVED, VIEWED, BOUGHT = "offer received", "offer viewed", "transaction"


def made_up_log() -> tuple[list, list, list]:
    r = random.Random(4)
    offers = [(f"o{i}", "bogo", 5, 5, d, ["email"]) for i, d in enumerate([0.5, 1.0, 2.0])] + [("unused", "bogo", 5, 5, 1.0, ["email"])]
    events = []
    for _ in range(900):
        account, event, at = f"a{r.randrange(12)}", r.choice([RECEIVED, VIEWED, BOUGHT, BOUGHT, "offer completed"]), r.randrange(0, 120, 6) / 1.0
        amount, offer = (r.choice([1.5, 2.0, None]), None) if event == BOUGHT else (None, r.choice(["o0", "o1", "o2", "gone", None]))
        if event != RECEIVED or at % 24 == 0:
            events.append((account, event, at, amount, offer, None))
    return offers, [*events, *events[:40]], [(f"a{i}", "F", 30, None, 1.0) for i in range(2, 16)]


def plain_attribution(offers: list, events: list) -> dict:
    hours = {o[0]: 24 * o[4] for o in offers}
    times = defaultdict(set)
    for account, event, at, _, offer, _ in events:
        times[account, event, offer].add(at)
    out = {o: [0, set(), 0.0] for o in [*hours, None]}
    for account, event, x, amount, *_ in events:
        if event != BOUGHT:
            continue
        live = [(-v, o) for o in hours for v in times[account, VIEWED, o] for t in times[account, RECEIVED, o] if t <= v <= x <= t + hours[o]]
        row = out[min(live)[1] if live else None]
        row[0] += 1
        row[1].add(account)
        row[2] += amount or 0
    return {o: (n, len(who), pytest.approx(total)) for o, (n, who, total) in out.items()}


def plain_uplift(events: list, profiles: list) -> dict:
    known, waves = {p[0] for p in profiles}, sorted({e[2] for e in events if e[1] == RECEIVED})
    out = {}
    for i, w in enumerate(waves):
        end = waves[i + 1] if i + 1 < len(waves) else float("inf")
        buyers = {e[0] for e in events if e[1] == BOUGHT and w <= e[2] < end} & known
        sent = defaultdict(set)
        for e in events:
            if e[1] == RECEIVED and e[2] == w and e[0] in known:
                sent[e[4]].add(e[0])
        control = known - set().union(*sent.values())
        for offer, who in sent.items():
            if offer is not None:
                p, n, m = len(who & buyers) / len(who), len(who), len(control)
                q = len(control & buyers) / m if m else None
                rest = (q, p - q, sqrt(p * (1 - p) / n + q * (1 - q) / m)) if m else (None, None, None)
                out[w, offer] = pytest.approx((n, m, p, *rest)) if m else (n, m, p, *rest)
    return out


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_against_plain_loops(spark, data_dir, source):
    if source == "odd":
        folder = os.path.join(data_dir, source)
        raw = (tables.read_offer_catalog, ingest.clean_offers), (tables.read_offer_events, ingest.clean_events), (tables.read_customer_profiles, ingest.clean_profiles)
        offers, events, profiles = ([tuple(r) for r in clean(read(spark, folder)).collect()] for read, clean in raw)
    else:
        offers, events, profiles = made_up_log()
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((offers, schemas.OFFER_CATALOG), (events, schemas.CLEAN_EVENTS), (profiles, schemas.CLEAN_PROFILES))]
    got = {r[0]: tuple(r)[1:] for r in attribution.revenue_attribution(frames[1], frames[0]).collect()}
    assert got == plain_attribution(offers, events)
    assert sum(n for n, *_ in got.values()) == sum(e[1] == BOUGHT for e in events)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in attribution.uplift_by_wave(frames[1], frames[2]).collect()}
    assert got == plain_uplift(events, profiles)


def test_without_events(spark):
    events, offers = spark.createDataFrame([], schemas.CLEAN_EVENTS), spark.createDataFrame(made_up_log()[0], schemas.OFFER_CATALOG)
    assert {tuple(r)[1:] for r in attribution.revenue_attribution(events, offers).collect()} == {(0, 0, 0.0)}
    assert attribution.uplift_by_wave(events, spark.createDataFrame([], schemas.CLEAN_PROFILES)).count() == 0
