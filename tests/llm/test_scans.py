from __future__ import annotations

import random
import re

import pytest

from tallystream.llm import credentials, pii
from tallystream.llm.licenses import find_licenses, fit_license_model, noticed, training_paragraphs
from tallystream.llm.quality import clean_lines, judge, line_fails, repeated_words
from tallystream.llm.spans import base_count, base_digest, listed

from .rows import ODD, frame, prose

# All keys, numbers and addresses below are made up for these tests.
KEY = "q7Zk2Vx9LmW4tR8bYc3N"


def secrets_by_definition(text: str) -> set[tuple]:
    rules = {"assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|"""
                        r"""[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
                        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    return {(kind, *m.span()) for kind, (rule, part, least) in rules.items()
            for m in re.finditer(rule, text) if len(m[part]) >= least}


def personal_by_definition(text: str) -> set[tuple]:
    def digits(m) -> list[int]:
        return [int(c) for c in m[0] if c.isdigit()]

    def card(m) -> bool:
        d = digits(m)[::-1]
        return 14 <= len(d) <= 19 and (
            sum(d[0::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                    lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", card),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    return {(kind, *m.span()) for kind, (rule, good) in rules.items()
            for m in re.finditer(rule, text) if good(m)}


PIECES = ["password", "Token", "ſecret", "api_key", "APIKey", " = ", ":", '"', "'", "=", "AKIA",
          "AKIAABCDEFGHIJKLMN", "deadbeef", "0123456789", "é", "ß ", "\n", " ", "abcdefghijkl",
          "x@y.zz", "@", "a.b", "+1 (234) 555-1234", "+", "10.0.0.1", "300.1.1.1", ".", "-", "(",
          "4111111111111111", "4111 1111 1111 1111", "7", "00", "255"]


def random_texts(n: int) -> list[str]:
    draw = random.Random(9)
    return ["".join(draw.choices(PIECES, k=draw.randint(1, 14))) for _ in range(n)]


def test_fixed_rules_match_their_definitions():
    for text in random_texts(20_000):
        data = text.encode()
        for module, plain in ((credentials, secrets_by_definition), (pii, personal_by_definition)):
            found = module.in_code_points(data, module.known_spans(data))
            assert {s[:3] for s in found} == plain(text), text


def test_random_keys_are_found_without_a_label(spark):
    rows = [(k, prose(80, k) + f' token = "{random.Random(k).randbytes(20).hex()}" x')
            for k in range(40)]
    model = credentials.fit_secret_model(credentials.labelled_samples(frame(spark, rows)))
    texts = [(100, f"é run it with {KEY} now"), (101, "the_quick_brown_fox_jumps_over_it_2"),
             (102, "no " + "words" * 9), (103, f"AWS_SECRET_ACCESS_KEY={KEY}{KEY[::-1]}"),
             (104, f"STRIPE_KEY={KEY}"), (105, f"see http://x.zz/a?sig={KEY}&b=1"), *ODD]
    docs = frame(spark, texts)
    out = credentials.find_secrets(docs, model, out="score")
    assert out.columns == docs.columns and out.count() == len(texts)
    spans = {r["doc_id"]: r["s"] for r in out.select("doc_id", listed("score").alias("s")).collect()}
    assert spans.pop(100) == "random:14:34"
    assert spans.pop(103) == "random:22:62"
    assert spans.pop(104) == "random:11:31"
    assert spans.pop(105) == "random:22:42"
    assert set(spans.values()) == {""}
    none = credentials.fit_secret_model(credentials.labelled_samples(docs.limit(0)))
    assert credentials.find_secrets(docs, none).where("size(secrets) > 0").count() == 0


# Names, paths and record ids that are long but no secrets.
ORDINARY = """AbstractHttp2ConnectionFactoryBean test_user_login_returns_404_when_missing
usr/local/lib/python3/site-packages getElementsByTagNameNS2 com/example/service/v2/UserController
application-server-us-east-1b MAX_CONCURRENT_CONNECTIONS_PER_HOST_2 kube-system-coredns-node-7
ThisIsAVeryLongClassName3 images/2024/03/summer-holiday-photo-12 Base64InputStreamReader2
node_modules/react-dom/index18 XMLHttpRequest2UploadEventTarget create_table_orders_2024_partition_7
sha256_digest_of_the_file libssl-dev-amd64-build-7 utf8mb4_unicode_520_ci_collation
IPv6AddressRangeValidator4 release-candidate-2024-11-build9 org/apache/spark/sql/v2/avro/AvroScan4
123e4567-e89b-12d3-a456-426614174000 api/v1/users/9f1c2d3e-4b5a-4c6d-8e7f-0a1b2c3d4e5f/orders
convert_temperature_to_fahrenheit_v2 backup-2023-12-31-full-database DefaultRetryPolicy5Seconds
feature/login-page-redesign-42 AUTHENTICATION_TIMEOUT_SECONDS_30 parse_iso8601_duration_string
src/main/java/example/Application2Test web-frontend-deployment-3-replica calculateMonthlyInterestRate12
home/user/projects/report2024/final customer_address_line_2_normalized HttpServletRequestWrapper2Factory
quarterly-results-2022-q3-presentation GL_COMPRESSED_RGBA8_ETC2_EAC_FORMAT windows-server-2019-datacenter
migration_0042_add_index_to_orders docs/getting-started/chapter-10 StringToInteger32ConverterImpl
test_case_17_handles_empty_input us-central1-docker-registry-mirror LinearRegression2DModelTrainer
static/css/bootstrap4/theme-dark temperature_sensor_reading_15min employee-onboarding-checklist-v7
kotlin_coroutines_flow_operator_3 OpenGLES3TextureRendererThread nightly-integration-tests-run-88
var/log/nginx/access-log-archive-5 UnsupportedMediaType415Exception""".split()


def test_ordinary_names_are_no_secrets(spark):
    rows = [(k, prose(80, k) + f' token = "{random.Random(k).randbytes(20).hex()}" x')
            for k in range(40)]
    model = credentials.fit_secret_model(credentials.labelled_samples(frame(spark, rows)))
    texts = [(k, f"see {name} there") for k, name in enumerate(ORDINARY)]
    out = credentials.find_secrets(frame(spark, [*texts, (99, f"see {KEY} there")]), model)
    assert len(ORDINARY) >= 50
    assert [r["doc_id"] for r in out.where("size(secrets) > 0").collect()] == [99]


def card(seed: int, good: bool) -> str:
    body = "4" + "".join(random.Random(seed).choices("0123456789", k=14))
    return next(body + d for d in "0123456789" if pii.luhn((body + d).encode()) == good)


def test_numbers_side_by_side_are_told_apart(spark):
    rows = [(k, f"{prose(20, k)} {card(k, k % 2 == 0)} then +1 (234) 555-{1000 + k} end")
            for k in range(300)]
    model = pii.fit_pii_model(pii.labelled_runs(frame(spark, rows)))
    texts = [(500, f"é {card(501, False)} {card(500, True)} x"), (501, card(503, False)), *ODD]
    docs = frame(spark, texts)
    out = pii.find_personal_data(docs, model, out="score").select(
        "doc_id", listed("score").alias("all"), base_count("score", "card").alias("n"),
        base_digest("score").alias("digest"))
    rows = {r["doc_id"]: r for r in out.collect()}
    assert rows[500]["all"] == "card:19:35" and rows[500]["n"] == 0
    assert all(not r["all"] for k, r in rows.items() if k != 500)
    assert len({r["digest"] for r in rows.values()}) == 1
    assert pii.fit_pii_model(pii.labelled_runs(docs.limit(0))).trees == []


def test_plain_phone_numbers_are_found(spark):
    rows = [(k, f"{prose(20, k)} {card(k, k % 2 == 0)} then +1 ({200 + k}) 555-{1000 + k} end "
                f"{10 ** 11 + 7919 * k}") for k in range(300)]
    model = pii.fit_pii_model(pii.labelled_runs(frame(spark, rows)))
    texts = [(1, "or (555) 123-4567 x"), (2, "or 555-123-4567 x"), (3, "or 100000424242 x")]
    out = pii.find_personal_data(frame(spark, texts), model, out="score")
    assert {r["doc_id"]: r["s"] for r in out.select("doc_id", listed("score").alias("s")).collect()} == {
        1: "phone:3:17", 2: "phone:3:15", 3: ""}


@pytest.fixture(scope="module")
def pii_model(spark):
    rows = [(k, f"{prose(20, k)} {card(k, k % 2 == 0)} then +1 ({200 + k}) 555-{1000 + k} end "
                f"{10 ** 11 + 7919 * k} on 2024-03-{k % 28 + 1:02d} {k % 24:02d}:15:00") for k in range(300)]
    return pii.fit_pii_model(pii.labelled_runs(frame(spark, rows)))


@pytest.mark.parametrize("text,spans", [
    ("at 2024-01-02 12:00:05 and 02.01.2024 12:00", ""), ("ISBN 978-3-16-148410-0 here", ""),
    ("100 200 3000\n400 500 6000", ""), ("hotel 100 200 3000", ""),
    ("4111 1111 1111 1111 2", "card:0:19"), ("7 4111111111111111", "card:2:18"),
    ("call 200 300 4000 now", "phone:5:17"), ("2024-01-02 555-123-4567", "phone:11:23")])
def test_numbers_are_taken_for_what_they_are(spark, pii_model, text, spans):
    out = pii.find_personal_data(frame(spark, [(1, text)]), pii_model, out="score")
    assert out.select(listed("score")).first()[0] == spans


@pytest.mark.parametrize("text", ["7" * 1_000_000, "a." * 500_000, "10.0.0.1 - 2024-01-02 12:00:05 GET "
                                  "/a?id=12345678 200 5120 17\n" * 18_000, "12 345 678 " * 90_000])
def test_long_texts_take_time_in_proportion(pii_model, text):
    import time
    data, took = text.encode(), []
    for part in (data[:len(data) // 4], data):
        began = time.process_time()
        pii.known_spans(part)
        list(pii.proposed(part))
        took.append(time.process_time() - began)
    assert took[1] < 8 * max(took[0], 0.1)


def test_numbers_of_many_groups_are_candidates():
    text = b"x 41 11 11 11 11 11 11 11 x"
    assert (2, 25, True, [2] * 8) in list(pii.candidates(text))


def test_repeated_words_match_a_plain_count():
    draw = random.Random(2)
    for _ in range(500):
        words = [draw.choice([b"a", b"b", b"c", b"d"]) for _ in range(draw.randint(0, 20))]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert repeated_words(words) == len(again)


def test_lines_are_judged_one_by_one(spark):
    good = prose(120, 1)
    menu = "Home | News | Sport | Weather | Travel | Contact"
    shout = "BUY!! NOW!! IT!! IS!! CHEAP!!"
    docs = frame(spark, [
        (21, good), (22, good + "\n" + menu), (23, prose(60, 2) + "\n" + "\n".join(
            " | ".join(prose(9, 70 + k).split()) for k in range(20))),
        (24, "\n".join(prose(9, k) + " " + shout for k in range(4))), (26, good + "\nWe use a cookie. Click here."), *ODD])
    out = clean_lines(docs, out="score")
    assert out.columns == docs.columns
    rows = {r["doc_id"]: r["score"] for r in out.collect()}
    assert {k for k, r in rows.items() if r["kept"]} == {21, 22, 26}
    assert rows[21]["cleaned"] == rows[22]["cleaned"] == rows[26]["cleaned"] == good
    assert rows[23]["base_failed"] is False and rows[21]["n_words"] == 120
    assert clean_lines(docs.limit(0)).count() == 0


def test_text_counts():
    text = "é a<b>\n \né a<b>\nx\u00a0y\x0bz | #\n"
    words, chars, symbols, lines, *_ = judge(text.encode(), 0.5)
    assert (words, chars, symbols, lines) == (8, 16, 6, 1)


@pytest.mark.parametrize("line,fails", [
    ("Roll each cookie in sugar and press it flat on the baking tray.", False),
    ("He said that he would read more about the old harbour some day.", False),
    ("We use a cookie to log in visitors and to send the newsletter.", True),
    ("Subscribe now", True), ("Read more", True), ("Copyright 2020, all rights reserved", True),
    ("© 2021 Beispiel GmbH. Alle Rechte vorbehalten.", True),
    ("Lire la suite", True), ("Política de privacidad y aviso legal de la casa", True)])
def test_boilerplate_needs_more_than_one_common_word(line, fails):
    assert line_fails(line.encode(), line.encode().split()) == fails


def test_a_recipe_that_names_its_cookies_in_every_line_stays():
    recipe = "\n".join([
        "Mix butter and brown sugar until each cookie base looks light and smooth in the bowl",
        "Add one egg, flour and salt so that the cookie dough comes together without any dry spots",
        "Shape every cookie by hand, leave some room between them and chill the tray for an hour",
        "Bake until the edge of the cookie turns golden, then let all of them rest before serving"])
    assert judge(recipe.encode(), 0.5)[6]


def test_held_out_quality_labels(folder):
    import duckdb
    rows = duckdb.sql(f"""SELECT quality, text FROM '{folder}/documents.parquet'
                          JOIN '{folder}/labels.parquet' USING (doc_id)""").fetchall()
    verdicts = [(q, judge(t.encode(), 0.5)) for q, t in rows]
    assert all(v[6] == bool(q) for q, v in verdicts if not v[5])


@pytest.fixture(scope="module")
def licence_model(spark):
    lines = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.",
             "This work is licensed under the GNU General Public License, version 3."]
    rows = [(k, f"{prose(30, k)}\n{lines[k % 3] if k % 2 else prose(5, k + 900)}") for k in range(200)]
    return fit_license_model(training_paragraphs(frame(spark, rows)))


def test_licence_families(spark, licence_model):
    docs = frame(spark, [
        (10, prose(40, 1) + "\n\nlicensed under the apache license version 2.0"),
        (11, "Released under the MIT License.\nLicensed under CC BY-NC 4.0."),
        (12, "She took her driving license to the mit"), (13, prose(400, 5)), *ODD])
    out = find_licenses(docs, licence_model, out="score")
    assert out.columns == docs.columns
    rows = {r["doc_id"]: [(s["family"], s["paragraph"]) for s in r["score"]] for r in out.collect()}
    size = prose(40, 1).count("\n") + 2
    assert rows[10] == [("Apache", size)]
    assert rows[11] == [("MIT", 0), ("CC-BY-NC", 1)]
    assert all(f == "unknown" for f, _ in rows[12])
    assert all(not s for k, s in rows.items() if k not in (10, 11, 12))


@pytest.mark.parametrize("line", [
    "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC-ND 4.0.",
    "This library is licensed under the GNU Lesser General Public License, version 3.",
    "This work is licensed under the GNU Affero General Public License, version 3.",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Released under the ISC License."])
def test_other_licences_are_unknown_and_not_a_near_family(licence_model, line):
    assert noticed(line) == "unknown"
    assert licence_model.family(line)[0] == "unknown"


@pytest.mark.parametrize("line,family", [
    ("// SPDX-License-Identifier: MIT", "MIT"), ("# SPDX-License-Identifier: Apache-2.0", "Apache"),
    ("SPDX-License-Identifier: BSD-2-Clause", "BSD"), ("SPDX-License-Identifier: GPL-2.0-only", "GPL"),
    ("SPDX-License-Identifier: Zlib", "unknown"), ("SPDX-License-Identifier: LGPL-2.1-only", "unknown"),
    ("Licensed under the Unlicense.", "unknown"),
    ("This library is distributed under the BSD 2-Clause License.", "BSD"),
    ("Redistribution and use in source and binary forms, with or without modification, are "
     "permitted provided that the following conditions are met:", "BSD")])
def test_short_notices_and_tags(spark, licence_model, line, family):
    assert noticed(line) == family or line.startswith("Redistribution")
    found = find_licenses(frame(spark, [(1, prose(20, 1) + "\n" + line)]), licence_model).collect()
    assert [r["family"] for r in found[0]["licenses"]] == [family]
