"""Secret spans.  All passwords and keys below are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from pondreport.llm import secrets

ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    words = ["configuration", "environment", "get_user_name", "international", "response", "HttpServletRequest", "unbelievable", "straightforward"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(60)) + f" token = {rng.getrandbits(128):032x}" * (i % 3 == 0)) for i in range(200)]
    return secrets.train_on(spark.createDataFrame(rows, "doc_id long, text string"))


def test_patterns_and_odd_rows(spark, model):
    rng = random.Random(2)
    parts = ["token", "=", ": ", "PassWord", "'", '"', "abcdef012345", "AKIA", "ABCDEF0123456789", "é", " ", "api_key", "apikey", "\n", "-", "deadbeef", "x", "ſecret=", "secret=", "K"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.choice([0, 3, 12, 60])))) for i in range(400)] + [(900, None), (900, None), (901, "w " * 50_000 + "AKIA" + "Z9" * 9)]
    found = {(r.doc_id): r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    for i, text in rows:
        base = plain(text)
        told = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in base)
        r = found[i]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in base) for k in range(3))
        assert r.base_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert set(filter(None, told.split(","))) <= set(r.spans.split(","))


def test_random_strings_are_told_from_identifiers(spark, model):
    rng = random.Random(3)
    keys = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(32)) for _ in range(100)]
    names = ["international_environment_configuration", "HttpServletRequestEnvironment", "straightforwardunbelievableresponse"]
    docs = spark.createDataFrame([(i, f"é {k} end") for i, k in enumerate([*keys, *names])], "doc_id long, text string")
    flagged = {r.doc_id: r.spans for r in secrets.find_secrets(docs, model).collect()}
    assert sum(flagged[i] == "random:2:34" for i in range(100)) >= 95
    assert [flagged[100 + i] for i in range(len(names))] == [""] * len(names)


def test_short_keys_are_told_from_identifiers(spark, model):
    rng = random.Random(6)
    keys = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(12 + i % 8)) for i in range(200)]
    names = ["get_response", "HttpResponse", "user_environment", "getConfiguration", "CONFIGURATION", "USER_ENVIRONMENT", "internationalname"]
    spans = list(secrets.spans_of(pa.array([f"see {k} end" for k in [*keys, *names]]), model))
    assert sum(s == [(4, 3, 4 + len(k))] for k, s in zip(keys, spans)) >= 190
    assert spans[200:] == [[]] * len(names)


@pytest.fixture(scope="module")
def corpus_model(spark, data_root):
    return secrets.train_on(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))


def test_ordinary_text_is_left_alone(corpus_model):
    ordinary = [
        "________________", "================", "+4915112345678", "9783161484100", "XMLHttpRequestFactoryBean", "/usr/local/lib/python3/dist",
        "Donaudampfschifffahrtsgesellschaft", "getElementsByClassName", "antidisestablishmentarianism", "/api/v1/users/12345/orders",
        "2024_01_31_report_final_v2", "CONSTANT_VALUE_NAME", "org/apache/spark/sql/functions", "20240131T120000", "AAAAAAAAAAAAAAAA",
    ]
    spans = list(secrets.spans_of(pa.array([f"see {w} end" for w in ordinary]), corpus_model))
    assert [w for w, found in zip(ordinary, spans) if found] == []


@pytest.mark.parametrize("size", [12, 16, 24, 40])
def test_keys_are_found_with_a_model_of_the_corpus(corpus_model, size):
    rng = random.Random(size)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=size)) for _ in range(400)]
    assert sum(map(bool, secrets.spans_of(pa.array(keys), corpus_model))) >= 380


def test_random_spans_same_as_plain_scoring(corpus_model):
    rng = random.Random(9)
    parts = [*"aZ9+/_= .é\n", "Word", "number", "".join(rng.choices(string.ascii_letters + string.digits, k=14)), "x7Kq"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)]
    for text, spans in zip(texts, secrets.spans_of(pa.array(texts), corpus_model)):
        expected = []
        for m in re.finditer("[A-Za-z0-9+/_=]{12,}", text):
            ratios = [corpus_model.table[ord(a), ord(b)] for a, b in zip(m[0], m[0][1:])]
            if sum(ratios) / len(ratios) >= secrets.CLEARLY_RANDOM:
                expected.append((m.start(), 3, m.end()))
        assert [s for s in spans if s[1] == 3] == expected


def test_neighbouring_rows_do_not_hide_keys(model):
    rng = random.Random(4)
    keys = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(32)) for _ in range(50)]
    texts = [t for k in keys for t in (f"see {k}", "next", "", None, f"{k} end")]
    together = list(secrets.spans_of(pa.array(texts), model))
    assert together == [next(secrets.spans_of(pa.array([t], pa.string()), model)) for t in texts]
    assert sum(spans == [(4, 3, 36)] for spans in together[::5]) >= 48
    assert sum(spans == [(0, 3, 32)] for spans in together[4::5]) >= 48


def test_keys_beside_pattern_matches(spark, model):
    rng = random.Random(7)
    key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40))
    text = f"é AKIA{'Z9Q4' * 4}/{key} token={key} end"
    assert next(secrets.spans_of(pa.array([text]), model)) == [(2, 1, 22), (2, 3, 63), (64, 0, 110)]
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert secrets.mask_secrets(docs, model).first().text == "é [secret] [secret] end"


def test_masking_keeps_rows_and_columns(spark, model):
    rows = [(1, "a password: hunter2hunter2 b", "x"), (2, None, "y"), (3, "clean", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert sorted(map(tuple, secrets.mask_secrets(docs, model).collect())) == [(1, "a [secret] b", "x"), (2, None, "y"), (3, "clean", "z")]
    assert secrets.mask_secrets(docs.limit(0), secrets.train_on(docs.limit(0))).count() == 0
