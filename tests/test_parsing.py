"""Decoding, parsing and validation of topic payloads. Payloads are made up for the test,
including deliberately broken ones."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from sales_engine.operators.messages import classify_records, decode_payloads, parse_sales

from helpers import records_from_texts

SALE = ["vente_id", "client_id", "produit_id", "timestamp", "quantite", "montant", "client_nom", "produit_nom", "categorie", "pays", "segment"]


def test_malformed_payloads_give_nulls(spark):
    payloads = [None, "", "{}", "null", "plain text", '{"vente_id": 1', "[1,2]"]
    rows = parse_sales(records_from_texts(spark, payloads)).collect()
    assert len(rows) == len(payloads)
    assert all(all(v is None for v in r) for r in rows)


def test_field_kinds(spark):
    cases = {
        '{"quantite":"2","montant":2.5}': {"montant": 2.5},
        '{"quantite":2.0,"montant":3}': {"montant": 3.0},
        '{"quantite":1,"montant":"2.5"}': {"quantite": 1},
        '{"vente_id":3000000000,"montant":1.5}': {"montant": 1.5},
        '{"pays":7}': {"pays": "7"},
        '{"QUANTITE":1,"extra":9,"montant":1}': {"montant": 1.0},
    }
    rows = parse_sales(records_from_texts(spark, list(cases))).collect()
    for (payload, expected), row in zip(cases.items(), rows):
        got = {k: v for k, v in row.asDict().items() if v is not None}
        assert got == expected, payload
    nan_row = parse_sales(records_from_texts(spark, ['{"montant":NaN}'])).collect()[0]
    assert math.isnan(nan_row.montant)


def test_only_one_complete_object_counts(spark):
    sale = json.dumps(_obj(montant=7.5))
    tails = [',"x":{"a":1}', ',"payload":{"vente_id":9}', ',{"a":1}', ',{"_end":1}', "]", "}", ' {"vente_id":9}', ",", "x", ',"x":1}', "],[1"]
    payloads = [sale, f"  {sale}\n", *(sale + tail for tail in tails), f"[{sale}]", f"[{sale}"]
    rows = parse_sales(records_from_texts(spark, payloads)).collect()
    assert [r.montant for r in rows] == [7.5, 7.5] + [None] * (len(payloads) - 2)
    assert all(v is None for r in rows[2:] for v in r)
    reasons = [r.reason for r in classify_records(records_from_texts(spark, payloads)).orderBy("offset").collect()]
    assert reasons == [None, None] + ["not_json_object"] * (len(payloads) - 2)


def test_text_fields_take_texts_and_numbers(spark):
    values = {"true": None, "false": None, "[1]": None, '{"k":1}': None, "7": "7", "1.5": "1.5", "null": None,
              '"true"': "true", '"[1]"': "[1]", '"{\\"client_nom\\": [1]}"': '{"client_nom": [1]}', '""': ""}
    for montant in ("1.5", "NaN"):
        payloads = [f'{{"client_nom":{v},"pays":"FR","montant":{montant}}}' for v in values]
        rows = parse_sales(records_from_texts(spark, payloads)).collect()
        assert [r.client_nom for r in rows] == list(values.values())
        assert {r.pays for r in rows} == {"FR"}


def test_decoding_replaces_invalid_utf8(spark):
    payloads = [b"caf\xe9", b"\xf0\x9f\x98", b"ok \xc3\xa9", b"", None, b"\xed\xa0\x80x"]
    rows = decode_payloads(records_from_texts(spark, payloads)).collect()
    for p, r in zip(payloads, rows):
        assert r.value_text == (None if p is None else p.decode("utf-8", "replace"))


def _brute_reason(v):
    import datetime
    import re

    if v is None:
        return "null_payload"
    try:
        t = v.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        o = json.loads(t)
    except ValueError:
        return "not_json_object"
    if not isinstance(o, dict):
        return "not_json_object"
    if any(k not in o for k in SALE):
        return "missing_field"
    for k in SALE:
        x = o[k]
        if x is None:
            continue
        if k in ("vente_id", "client_id", "produit_id", "quantite"):
            if not (isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31):
                return "bad_field"
        elif k == "montant":
            if not (isinstance(x, (int, float)) and not isinstance(x, bool) and math.isfinite(x)):
                return "bad_field"
        elif not isinstance(x, str):
            return "bad_field"
    ts = o["timestamp"]
    day = ts[:10] if ts is not None else None
    if day is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        return "bad_day"
    try:
        datetime.date.fromisoformat(day)
    except ValueError:
        return "bad_day"
    return None


def _sale(**over):
    base = {k: None for k in SALE}
    base.update({"vente_id": 1, "client_id": 2, "produit_id": 3, "timestamp": "2026-03-05T10:00:00", "quantite": 1, "montant": 9.5,
                 "client_nom": "Zoé", "produit_nom": "Lampe", "categorie": "Maison", "pays": "France", "segment": "Particulier"})
    base.update(over)
    return json.dumps(base, ensure_ascii=False).encode("utf-8")


def test_quarantine_reasons_match_rules(spark):
    payloads = [
        None, b"caf\xe9", b"[1]", b"{", b"", _sale(), _sale(quantite=2.0), _sale(quantite="2"), _sale(vente_id=2**31),
        _sale(montant="3"), _sale(pays=7), _sale(timestamp=None), _sale(timestamp="05/03/2026 10:00:00"),
        _sale(timestamp="2026-02-30T10:00:00"), _sale(timestamp="2026-03-05T10:00:00-05:00"), _sale(client_nom=None),
        _sale().replace(b'"quantite"', b'"QUANTITE"'), _sale().replace(b"9.5", b"NaN"), _sale(segment=True),
    ]
    rows = classify_records(records_from_texts(spark, payloads)).select("value", "reason").collect()
    for p, r in zip(payloads, rows):
        assert r.reason == _brute_reason(p), p


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(SALE + ["canal"]), st.one_of(st.none(), st.integers(-(2**40), 2**40), st.floats(allow_nan=False), st.text(max_size=8), st.booleans()), max_size=12), min_size=1, max_size=8))
def test_quarantine_property(spark, objects):
    payloads = [json.dumps(o).encode("utf-8") for o in objects]
    rows = classify_records(records_from_texts(spark, payloads)).select("reason").collect()
    assert [r.reason for r in rows] == [_brute_reason(p) for p in payloads]


def test_parse_matches_brute_force_on_topic_sample(spark, sf0001):
    from sales_engine.plans import jobs

    parsed = parse_sales(jobs.records(spark, sf0001), keep=["value"]).collect()
    for got in parsed:
        raw = got.record_value
        if raw is None:
            assert all(getattr(got, k) is None for k in SALE)
            continue
        try:
            o = json.loads(bytes(raw).decode("utf-8", "replace"))
        except ValueError:
            o = None
        if not isinstance(o, dict):
            assert all(getattr(got, k) is None for k in SALE)
            continue
        for k in ("client_nom", "segment", "categorie"):
            exp = o.get(k)
            if isinstance(exp, str):
                assert getattr(got, k) == exp


def _obj(**changed):
    sale = {"vente_id": 1, "client_id": 2, "produit_id": 3, "timestamp": "2026-03-05T10:00:00", "quantite": 1, "montant": 7.5}
    return sale | {k: "x" for k in ("client_nom", "produit_nom", "categorie", "pays", "segment")} | changed


def test_only_one_complete_object_is_a_sale(spark):
    good = _obj()
    text = json.dumps(good)
    broken = [text + " junk", text + text, text + ",", text.replace('"', "'"), "[" + text + "]", text[:-1]]
    records = records_from_texts(spark, [text, *broken])
    rows = parse_sales(records).collect()
    assert rows[0].vente_id == good["vente_id"] and all(v is None for row in rows[1:] for v in row)
    reasons = {r.offset: r.reason for r in classify_records(records).collect()}
    assert reasons == {0: None} | {i: "not_json_object" for i in range(1, 7)}


def test_quoted_amounts_are_no_numbers(spark):
    text = json.dumps(_obj(montant=7.5))
    amounts = ["NaN", '"NaN"', '"Infinity"', '"7.5"', "8"]
    rows = parse_sales(records_from_texts(spark, [text.replace("7.5", a) for a in amounts])).collect()
    assert math.isnan(rows[0].montant) and [r.montant for r in rows[1:]] == [None, None, None, 8.0]
    assert all(r.client_id is not None for r in rows)
