"""Languages, benchmark leaks, personal data, pages, licences and neighbours on made-up rows."""

import hashlib
import pathlib
import re
import textwrap

import numpy as np

from shopfloor.llm import decontaminate, languages, licenses, neighbours, pages, personal, queries


def test_held_out_languages_are_recognised(spark, sf001):
    root = sf001
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in queries.document_languages(spark, root).collect() if r.held_out]
    assert np.mean([r.lang_pred == labels[r.doc_id] for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_or_model_are_undetermined(docs, texts):
    labelled = docs.selectExpr("doc_id", "text", "'xx' AS lang")
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, languages.fit_languages(labelled)).collect()}
    assert {i for i, p in found.items() if p == "und"} == {1, 2, 3, 8}
    untrained = languages.fit_languages(labelled.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(docs, untrained).collect()} == {"und"}


def test_leaks_with_replaced_words_are_found(spark, docs, texts):
    passage = texts[8][1].split(" ")[30:60]
    passage[7] = passage[19] = "replaced"
    items = [(1, " ".join(passage)), (2, "words that stand in no document at all and never will be found here"), (3, None), (4, "too short")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()}
    assert {(20, 1), (301, 1)} <= found and {i for _, i in found} == {1} and all(d < 110 or d == 301 for d, _ in found)
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.count() == len([1 for i, _ in texts if (i, 1) not in found]) and kept.columns == docs.columns


def test_short_items_and_texts_without_spaces_leak(spark):
    # Made-up questions.
    rows = [(1, "Quiz: what is the capital of Peru? Lima."), (2, "What is the capital city of Peru?"), (3, "他说今天的天气非常好我们一起去公园散步吧然后回家")]
    items = [(1, "What is the capital of Peru?"), (2, "今天的天气非常好，我们一起去公园散步吧"), (3, "天气非常坏"), (4, "天气非常好")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()} == {(1, 1), (3, 2), (3, 4)}


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up personal data.
PERSONAL = [
    (1, "a@b.c@d.e x@y.z_q@r.s.t 1.2.3.4.5.6.7.8 001.2.3.4 300.1.1.1"),
    (2, None),
    (3, "1" * 6000 + " 4539 1488 0343 6467 +1 (202) 555-0100é+49 30 1234567 +1"),
    (4, "a" * 100000 + "@"),
    (5, "é 4539148803436467 x@x.yé %%@a.b"),
    (5, "é 4539148803436467 x@x.yé %%@a.b"),
    (6, "12 " * 20000),
    (7, "10.0.0.1 0.0.0.0 000.1.2.3 192.168.0.256"),
]


def fixed_forms(text: str) -> list[str]:
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
            valid = {
                "email": True,
                "ip": kind != "ip" or max(map(int, m[0].split("."))) <= 255,
                "card": 16 <= len(digits) <= 19 and luhn,
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            out += [f"{kind}:{m.start()}:{m.end()}"] * valid
    return out


def test_personal_data_of_fixed_forms(spark, monkeypatch):
    table = spark.createDataFrame(PERSONAL, "doc_id bigint, text string")
    monkeypatch.setattr(queries, "_table", lambda *_: table)
    got = sorted((r.doc_id, r.base_sha256) for r in queries.personal_data(spark, "").collect())
    assert got == sorted((i, hashlib.sha256(",".join(fixed_forms(t or "")).encode()).hexdigest()) for i, t in PERSONAL)
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(table).collect()}
    assert masked[2] is None and masked[5] == "é [card] [email]é [email]"
    assert masked[7] == "[ip] [ip] [ip] 192.168.0.256"


def test_identifiers_are_learned_from_context(spark):
    # Made-up customers: addresses seed the context in which an unknown kind of number stands.
    rows = [(i, f"reach customer u{i}@mail.test today") for i in range(60)] + [(99, "reach customer 77-4411-X today"), (100, "in 20250 days")]
    spans = personal.personal_spans(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [(r.doc_id, r.begin, r.end) for r in spans.where("kind = 'id'").collect()] == [(99, 15, 24)]


def test_main_text_of_pages():
    # A made-up page with everything that does not belong to the article.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>
    <header>Site</header><div class="cookie-notice">We use cookies</div><div id=content><h1>A &amp; B</h1><p>First <b>bold</b>ly
    said, in a long enough sentence.<p>Second&#33;<br>line</div><aside>More</aside><div class="comments"><p>Nice post, I say, nice post
    indeed</p></div><form>Mail</form><footer>2024</footer>"""
    assert pages.main_text(page) == "A & B First boldly said, in a long enough sentence. Second! line"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p></p>") == ""
    assert pages.main_text("plain  words") == "plain words"


def test_main_text_without_telling_names():
    # Made-up pages whose menus and adverts only their links give away.
    menu = "<ul>" + "".join(f"<li><a href=x>Topic {i}</a></li>" for i in range(9)) + "</ul>"
    advert = "<div><a href=x>Cheap shoes, today only</a></div>"
    told = [f"In part {i} the story goes on with a sentence that is long enough to be read as text." for i in range(6)]
    text = "<h1>Story</h1>" + "".join(f"<p>{t}</p>" for t in told[:3]) + "<p>Short <a href=x>one</a>.</p>" + "".join(f"<p>{t}</p>" for t in told[3:])
    wanted = " ".join(["Story", *told[:3], "Short one.", *told[3:]])
    assert pages.main_text(f"<body><div>{menu}</div><div>{text}</div>{advert}<div>{menu}</div></body>") == wanted
    assert pages.main_text(f"<body>{menu}{text}{advert}{menu}</body>") == wanted
    lines = "<br>".join(told)
    assert pages.main_text(f"<div>{menu}</div><div>{lines}</div>{advert}") == " ".join(told)
    halves = f"<div><p>{told[0]}</p><p>{told[1]}</p></div>{advert}<div><p>{told[2]}</p><p>{told[3]}</p></div>"
    assert pages.main_text(f"{menu}<div>{halves}</div>") == " ".join(told[:4])


def test_main_text_despite_misleading_names():
    # Made-up pages.
    told = " ".join(f"Sentence {i} of the article is as long as sentences are." for i in range(8))
    story = "".join(f"<p>{told}</p>" for _ in range(2))
    comments = "<div id=comments>" + f"<article>{told} I do not agree with it at all, and here is why. {told} {told}</article>" * 2 + "</div>"
    wanted = f"{told} {told}"
    assert pages.main_text(f"<div class='content has-sidebar'>{story}</div>{comments}") == wanted
    assert pages.main_text(f"<div id=page class='no-comments'>{story}</div>") == wanted
    assert pages.main_text(f"<p>Site</p><div class='social page'>{story}<div class=related><p>More</p></div></div>") == wanted
    assert pages.main_text(f"<article><div>{story}</div></article>{comments}") == wanted


def test_licences_match_as_entire_texts(spark):
    mit = dict(licenses.KNOWN_LICENSES[:1])["MIT"]
    rows = [
        (1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ;")),
        (2, "Some text.\nlicensed under the apache licence, version 2.0\nMore."),
        (3, mit + " And more."),
        (4, None),
        (4, None),
    ]
    found = licenses.license_matches(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license_id, tuple(r.notices)) for r in found if r.doc_id != 4) == [(1, "MIT", ()), (2, None, ("Apache-2.0",)), (3, None, ())]
    assert len(found) == 5


def test_long_licences_and_headers_of_several_lines_match(spark):
    stored = pathlib.Path(licenses.__file__).parent / "license_texts"
    names = sorted(f.name for f in stored.iterdir() if (f / "text.txt").exists())
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC-BY-SA-4.0"} <= set(names)
    # Every text as a comment in capitals, and source files made up around the standard headers.
    rows = [(n, "Copyright 2021 Somebody\n" + textwrap.indent((stored / n / "text.txt").read_text().upper(), "// ")) for n in names]
    headers = sorted(f.name for f in stored.iterdir() if (f / "header.txt").exists())
    for n in headers:
        lines = textwrap.wrap((stored / n / "header.txt").read_text(), 50)
        rows.append((f"{n} header", "\n".join(["#!/bin/sh", "# Copyright (C) 2021 Somebody", "#", *[f"# {line}" for line in lines], "", "echo done"])))
    found = {r.doc_id: r for r in licenses.license_matches(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {n: found[n].license_id for n in names} == {n: n for n in names}
    assert {n: found[f"{n} header"].notices for n in headers} == {n: [n] for n in headers}


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24)]
    rows += [(6000 + i, x[7].tolist()) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=10).toPandas()
    valid = [(i, np.array(v)) for i, v in rows if not 5000 <= i < 5004]
    ids, vectors = np.array([i for i, _ in valid]), np.stack([v for _, v in valid])
    hits = 0
    for query, own in got.groupby("query_id"):
        assert own["rank"].tolist() == list(range(1, 11))
        score = vectors @ vectors[ids == query][0]
        score[ids == query] = -np.inf
        hits += len(set(own.vec_id) & set(ids[np.lexsort((ids, -np.round(score, 9)))[:10]]))
    assert hits >= 0.9 * len(got) and got.query_id.nunique() == 61
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_every_query_gets_all_its_neighbours_however_far_they_are(spark):
    rng = np.random.default_rng(5)
    side = np.eye(16)[0] * 9
    x = np.concatenate([side + rng.standard_normal((400, 16)) * 0.1, -side + rng.standard_normal((3, 16)) * 0.1])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id >= 398"), k=10).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in got} == dict.fromkeys(range(398, 403), 10)


def test_a_query_goes_to_a_part_once_not_once_for_every_cell(spark):
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((500, 24)))], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id < 20"), k=5)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 100 and "cell" not in plan
