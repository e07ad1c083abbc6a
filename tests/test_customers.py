"""Find-or-create customers against a plain sequential model. All rows are made up."""

import datetime as dt
import random

from proofbox.operators import customers as cu
from tests.builders import tables


def _norm_email(e):
    e = (e or "").strip().lower()
    return e or None


def _phone(p):
    p = (p or "").strip()
    return p or None


def _sequential(existing, contacts):
    """The rules applied one contact at a time."""
    cust = [dict(id=c["id"], email=_norm_email(c["email"]), phone=_phone(c["phone"])) for c in existing]
    next_id = max([c["id"] for c in existing] + [0]) + 1
    out = {}
    for c in sorted(contacts, key=lambda c: (c[7], c[0])):
        cid, kind, channel, name, email, phone = c[:6]
        e = _norm_email(email)
        if kind == "signup" and not (name or "").strip():
            out[cid] = (None, "skipped")
            continue
        if kind == "order" and e is None:
            out[cid] = (None, "no_customer")
            continue
        hit = [x["id"] for x in cust if e is not None and x["email"] == e]
        if hit:
            out[cid] = (min(hit), "matched_email")
            continue
        p = _phone(phone)
        if kind == "signup":
            hit = [x["id"] for x in cust if p is not None and x["phone"] == p]
            if hit:
                out[cid] = (min(hit), "matched_phone")
                continue
        cust.append(dict(id=next_id, email=e, phone=p))
        out[cid] = (next_id, "created")
        next_id += 1
    return out


def test_resolve_customers_matches_sequential_model(spark):
    rnd = random.Random(7)
    emails = ["a@x", " A@X", "b@x", "c@x", "", None, "d@x"]
    phones = ["1", "2", "3", " 2", "", None]
    existing = [{"id": 1, "name": "Ann", "email": "a@x", "phone": "9"},
                {"id": 4, "name": "Bo", "email": None, "phone": "2"}]
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    contacts = []
    for i in range(1, 61):
        kind = rnd.choice(["order", "signup"])
        contacts.append((i, kind, rnd.choice(["online", "counter"]), rnd.choice(["N", "", " "]),
                         rnd.choice(emails), rnd.choice(phones), None,
                         t0 + dt.timedelta(minutes=rnd.randint(0, 30))))
    t = tables(spark, customers=existing)
    df = spark.createDataFrame(contacts, cu.CONTACT_SCHEMA)
    got = {r.contact_id: (r.customer_id, r.how) for r in cu.resolve_customers(t, df)["resolved"].collect()}
    assert got == _sequential(existing, contacts)


def test_many_contacts_that_share_a_phone_take_few_rounds(spark, monkeypatch):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "order" if i < 1000 else "signup", "online", "N", f"e{i % 1100}@x", "1", None, t0 + dt.timedelta(minutes=i))
            for i in range(1500)]
    saved, save = [], cu._saved
    monkeypatch.setattr(cu, "_saved", lambda df, path: saved.append(path) or save(df, path))
    out = cu.resolve_customers(tables(spark), spark.createDataFrame(rows, cu.CONTACT_SCHEMA))
    assert out["resolved"].count() == 1500 and out["new_customers"].count() == 1000
    assert sum("round-" in path for path in saved) <= 4


def test_new_members_joined_when_they_signed_up(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "signup", "web", "N", "a@x", "", None, t0 + dt.timedelta(days=i)) for i in (3, 2)]
    members = cu.resolve_customers(tables(spark), spark.createDataFrame(rows, cu.CONTACT_SCHEMA))["new_members"]
    assert [m.joined_at.astimezone(dt.timezone.utc) for m in members.collect()] == [t0 + dt.timedelta(days=2)]
