"""Topic checks against answers computed in Python from the raw records."""

import datetime
import json
import re

from sales_engine.plans import jobs

SALE = ["vente_id", "client_id", "produit_id", "timestamp", "quantite", "montant", "client_nom", "produit_nom", "categorie", "pays", "segment"]


def _parsed(value):
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _valid_day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def test_late_sales_by_day(spark, sf001):
    rows = jobs.records(spark, sf001).select("value", "timestamp").collect()
    expected = {}
    for r in rows:
        obj = _parsed(r.value)
        ts = obj.get("timestamp") if obj else None
        day = _valid_day(ts[:10]) if isinstance(ts, str) else None
        if day is None:
            continue
        broker_day = r.timestamp.astimezone(datetime.timezone.utc).date() if r.timestamp.tzinfo else r.timestamp.date()
        delay = (broker_day - day).days
        n, late, worst = expected.get(day, (0, 0, None))
        expected[day] = (n + 1, late + (delay >= 1), delay if worst is None else max(worst, delay))
    got = {r.jour: (r.n_sales, r.n_late, r.max_delay) for r in jobs.late_sales_by_day(spark, sf001).collect()}
    assert got == expected


def test_redelivered_payloads(spark, sf001):
    rows = jobs.records(spark, sf001).select("value", "partition", "offset", "timestamp").collect()
    seen = {}
    for r in rows:
        obj = _parsed(r.value)
        if obj is None or all(obj.get(k) is None for k in SALE):
            continue
        entry = seen.setdefault(bytes(r.value), {"pos": set(), "ts": []})
        entry["pos"].add((r.partition, r.offset))
        entry["ts"].append(r.timestamp)
    expected = {
        v.decode("utf-8", "replace"): (len(e["pos"]), min(e["ts"]), max(e["ts"]))
        for v, e in seen.items()
        if len(e["pos"]) >= 2
    }
    got = {r.value_text: (r.n_positions, r.first_seen, r.last_seen) for r in jobs.redelivered_payloads(spark, sf001).collect()}
    assert got == expected


def test_ingestion_lag_by_day(spark, sf001):
    import math

    pattern = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?")
    lags = {}
    for r in jobs.bronze(spark, sf001).select("jour", "timestamp", "date_ingestion").collect():
        m = pattern.fullmatch(r.timestamp or "")
        if not m:
            continue
        try:
            frac = m.group(7) or ""
            micros = int((frac[1:] + "000000")[:6]) if frac else 0
            sale = datetime.datetime(*map(int, m.groups()[:6]), micros, tzinfo=datetime.timezone.utc)
        except ValueError:
            continue
        stamp = r.date_ingestion if r.date_ingestion.tzinfo else r.date_ingestion.replace(tzinfo=datetime.timezone.utc)
        delta = stamp - sale
        lags.setdefault(r.jour, []).append((delta.days * 86400 + delta.seconds) + delta.microseconds / 1e6)
    got = {r.jour: (r.n_rows, r.median_lag, r.max_lag) for r in jobs.ingestion_lag_by_day(spark, sf001).collect()}
    assert set(got) == set(lags)
    for day, vals in lags.items():
        vals.sort()
        n, median, top = got[day]
        assert n == len(vals)
        assert abs(median - vals[math.ceil(len(vals) / 2) - 1]) < 1e-6 and abs(top - vals[-1]) < 1e-6


def test_churn_features(spark, sf0001):
    import math

    cutoff = datetime.date(2026, 3, 30)
    history = [(r.client_id, r.jour, r.montant) for r in jobs.bronze(spark, sf0001).select("client_id", "jour", "montant").collect()]
    for r in jobs.records(spark, sf0001).select("value").collect():
        obj = _parsed(r.value)
        if obj is None:
            history.append((None, None, None))
            continue
        cid = obj.get("client_id")
        cid = cid if isinstance(cid, int) and not isinstance(cid, bool) and -(2**31) <= cid < 2**31 else None
        ts = obj.get("timestamp")
        ts = ts if isinstance(ts, str) else (json.dumps(ts) if ts is not None and not isinstance(ts, (dict, list)) else None)
        amount = obj.get("montant")
        amount = float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
        history.append((cid, ts[:10] if ts is not None else None, amount))
    per = {}
    for cid, jour, amount in history:
        if cid is None:
            continue
        e = per.setdefault(cid, {"n": 0, "days": set(), "spend": 0.0})
        e["n"] += 1
        d = _valid_day(jour)
        if d:
            e["days"].add(d)
        if amount is not None and not math.isnan(amount):
            e["spend"] += amount
    got = {r.client_id: r for r in jobs.churn_features(spark, sf0001).collect()}
    accounts = {r.id for r in jobs.load(spark, sf0001, "comptes_clients").select("id").collect()}
    assert set(got) == accounts
    for cid in accounts:
        e = per.get(cid, {"n": 0, "days": set(), "spend": 0.0})
        g = got[cid]
        assert (g.n_sales, g.n_days) == (e["n"], len(e["days"]))
        assert abs(g.spend - e["spend"]) < 1e-6
        assert g.recency_days == ((cutoff - max(e["days"])).days if e["days"] else None)


def test_bronze_rows_day_key_and_clock(spark, sf001):
    from pyspark.sql import functions as F

    rows = jobs.bronze_rows(spark, sf001)
    assert rows.count() == jobs.records(spark, sf001).count()
    stamps = rows.select(F.unix_micros("date_ingestion").alias("t")).distinct().collect()
    assert [r.t for r in stamps] == [int(datetime.datetime(2026, 3, 30, tzinfo=datetime.timezone.utc).timestamp() * 1_000_000)]
    for r in rows.select("timestamp", "jour").collect():
        assert r.jour == (None if r.timestamp is None else r.timestamp[:10])
