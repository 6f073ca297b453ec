"""Devices joined to visitors, against a plain union of sets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from clickstar.operators.identities import visitor_identities

SCHEMA = "device_id string, user_id_db string, email_address string"


def plain(events):
    """The set of devices that each device belongs with."""
    owner = {}
    holders = defaultdict(set)
    for device, user, email in events:
        if device in (None, "", "false"):
            continue
        owner.setdefault(device, {device})
        lowered = "".join(c.lower() if c.isascii() else c for c in email or "")
        for kind, value, given in (("u", user, user), ("m", lowered, email)):
            if given not in (None, "", "false"):
                holders[kind, value].add(device)
    for devices in holders.values():
        joined = set().union(*[owner[d] for d in devices])
        for device in joined:
            owner[device] = joined
    return owner


def check(spark, events):
    got = visitor_identities(spark.createDataFrame(events, SCHEMA)).collect()
    wanted = {d: (min(group, key=str.encode), len(group)) for d, group in plain(events).items()}
    assert len(got) == len(wanted)
    assert {r.device_id: (r.visitor_id, r.devices) for r in got} == wanted
    return wanted


def test_random_links_and_odd_texts(spark):
    # Made-up ids; the same text as account and as email address is no link.
    rng = random.Random(3)
    texts = [None, "", "false", "False", "É@x", "é@x", "a@x", "A@X", "same"]
    events = [
        (rng.choice([None, "", "false", *[f"d{rng.randrange(150)}", f"é{rng.randrange(30)}"] * 3]),
         rng.choice([None, "false", "same", *[f"u{rng.randrange(90)}"] * 3]) if rng.random() < 0.5 else None,
         rng.choice([*texts, f"M{rng.randrange(60)}@x", f"m{rng.randrange(60)}@x"]) if rng.random() < 0.1 else None)
        for _ in range(260)
    ]
    sizes = Counter(n for _, n in check(spark, events + events[:50]).values())
    assert sizes[1] and max(sizes) > 3


def test_long_chain_and_shared_account(spark):
    rng = random.Random(8)
    names = [f"{n:03d}" for n in range(300)]
    rng.shuffle(names)
    chain = [(d, f"u{n + k}", None) for n, d in enumerate(names) for k in (0, 1)]
    check(spark, chain + [(f"x{n}", "everyone", None) for n in range(500)])


def test_no_events(spark):
    assert visitor_identities(spark.createDataFrame([], SCHEMA)).count() == 0
