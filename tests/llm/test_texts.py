"""Extraction, chat formatting, languages, licences and token counts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from flowvigil.llm import chat_format, html_text, language_id, license_scan, token_counts

# A made-up page with everything that is not article text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header><h2>Site</h2></header><nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies on this site to count
visits.</p></div><main><article><h1>A &amp; B</h1><p>First&nbsp;<a href=x>link</a> para<b>graph</b>.<p>Second<br>line
<script>var t="</p>"</script><aside>See also</aside><form><label>Mail</label></form></article></main>
<section id="comments"><article><p>I do not agree with any of this at all</p></article></section><footer>&copy; us</footer>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p>only &lt;this&gt;", 0), (1, "u", PAGE, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = [tuple(r) for r in html_text.extract_main_text(pages).orderBy("page_id").collect()]
    text = "A & B First link paragraph. Second line"
    assert got == [(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (3, "u", "", 0), (4, "u", "only <this>", 11)]


def test_pages_without_an_article_element():
    tree = html_text.fit_tree(html_text.LABELLED_BLOCKS)
    body = f"<p>{'word ' * 60}</p><p>{'text ' * 40}</p>"
    page = f"<div><a href=a>Home</a></div><div><a href=b>News</a></div>{body}<div class=footer>2020</div>"
    assert html_text.main_text(page, tree) == ("word " * 60 + "text " * 40).strip()


@pytest.mark.parametrize(
    ("attributes", "shown"),
    [
        ('style="overflow:hidden"', True),
        ('title="the hidden valley" data-hidden=1', True),
        ('aria-hidden="false"', True),
        ("hidden", False),
        ('id=x hidden=""', False),
        ('style="color:red; display: none"', False),
        ("style='visibility:hidden'", False),
        ('aria-hidden="true"', False),
    ],
)
def test_only_elements_that_are_not_shown_are_left_out(attributes, shown):
    tree = html_text.fit_tree(html_text.LABELLED_BLOCKS)
    text = ("word " * 60).strip()
    page = f"<div {attributes}><article><p>{text}</p></article></div>"
    assert html_text.main_text(page, tree) == (text if shown else "")


STORY = " ".join(f"<p>{f'story{k} ' * 30}</p>" for k in range(4))
STORY_TEXT = " ".join(f"story{k}" for k in range(4) for _ in range(30))


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post category-social'>{}</article>",
        "<div class=has-sidebar><article>{}</article></div>",
        "<body class='no-sidebar'><main id=content>{}</main>",
        "<div class='search-results'><h1>story0</h1><article>{}</article></div>",
        "<a name=top><div>{}</div>",
        "<article><p>A teaser of another text</p></article><div>{}</div>",
        "<span class=ad>Buy <span>now</span> cheap</span><div>{}</div>",
        "<article>{}</article><div class=comments><article><p>I disagree " + "so much " * 90 + "</p></article></div>",
    ],
)
def test_stories_are_kept_whole(page):
    found = html_text.main_text(page.format(STORY), html_text.fit_tree(html_text.LABELLED_BLOCKS))
    assert found.removeprefix("story0 story0 story0").strip() in STORY_TEXT and STORY_TEXT in found
    assert not {"Buy", "cheap", "disagree", "teaser"} & {*found.split()}


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_conversations_can_be_read_back(spark):
    hostile = "\\<turn> </turn>\\/ <|endoftext|> <text>\n\\"  # made up: all control strings
    turns = {
        1: [("user", " hi "), ("assistant", " ok\n\n"), ("user", "日本 🙂"), ("assistant", "🙂é")],
        2: [("assistant", hostile), ("", ""), ("a<text>b", hostile), ("assistant", "")],
        3: [("system", "nothing to learn")],
        4: [("assistant", "long " * 50_000)] * 6,  # more than one part
    }
    rows = [(c, k, role or None, text or None, 0) for c, own in turns.items() for k, (role, text) in enumerate(own)]
    random.Random(2).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    formatted = chat_format.format_conversations(frame, _tokenizer("byte_bpe_50k.json"))
    assert formatted.where("conv_id = 4").count() == 2
    for row in chat_format.conversation_digests(formatted).collect():
        own = turns[row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_format.conversation_digests(formatted.where("false")).count() == 0


def _speak(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    tongues = {"aa": "ka ti ro shu ne", "bb": "öl ung sch ein ter", "cc": "eau qui ré ment le"}
    rows = [(i, _speak(rng, s.split(), rng.choice([8, 40, 3000])), k) for i, (k, s) in enumerate([*tongues.items()] * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(table.where("doc_id < 60"))
    odd = spark.createDataFrame([(900, None, "aa"), (901, "", "aa"), (902, "12 . |", "aa"), (903, "日本", "aa")], table.schema)
    got = {r.doc_id: r for r in language_id.identify_language(table.unionByName(odd), model).collect()}
    assert len(got) == 124
    assert sum(got[i].lang_pred == k for i, _, k in rows if i >= 60) >= 59
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in tongues
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.fit_language_model(table.where("false"))
    assert language_id.identify_language(table.limit(1), nothing).first().lang_pred == "und"


def test_token_counts_equal_the_public_tokenizer(spark):
    from tokenizers import Tokenizer, models

    rng = random.Random(4)
    for bytes_known in (True, False):
        vocabulary = token_counts.load_vocabulary(_tokenizer("piece_bpe_32k.model"))._replace(byte_pieces=bytes_known)
        pieces = [("<unk>", 0.0), *vocabulary.pieces.items()]
        pieces += [(f"<0x{b:02X}>", 0.0) for b in range(256)] if bytes_known else []
        exact = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=bytes_known))
        texts = [None, "", " ", "a  b\n\nc ▁ ▁▁d", "日本語 🙂🙂 тест", "a" * 300, " " * 90 + "z", _speak(rng, ["the", "un", "ing", "x7"], 2000)]
        rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
        for r in token_counts.count_tokens(rows, vocabulary).collect():
            text = texts[r.doc_id]
            assert r.n_tokens == (len(exact.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), text
            assert r.n_chars == len(text or "")


def test_licence_notices(spark, licence_model):
    notices = {
        "Released under the MIT License.": "MIT",
        "This file is licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Distributed under the GNU General Public License, version 3.": "GPL",
        "Text licensed under CC BY-NC 4.0.": "CC-BY-NC",
    }
    plain = ["Er ging an der Schule vorbei.", "The general public read the text with care.", "", "|"]
    text = "\n".join([*plain, *notices, *plain])
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, plain[0], "x")], "doc_id long, text string, family string")
    got = license_scan.find_licenses(rows, licence_model).collect()
    assert [(r.doc_id, r.notice, r.family) for r in sorted(got, key=lambda r: r.paragraph)] == [(1, n, f) for n, f in notices.items()]


@pytest.fixture(scope="module")
def licence_model(spark):
    return license_scan.fit_license_model(spark)


def _licences(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {k: set() for k in range(len(texts))}
    for r in license_scan.find_licenses(rows, model).collect():
        found[r.doc_id].add(r.family)
    return [found[k] for k in range(len(texts))]


def test_every_licence_name_is_found(spark, licence_model):
    notices = [(f"Released under the {name}.", family) for family, names in license_scan.FAMILY_NAMES.items() for name in names]
    rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(notices)], "doc_id long, text string")
    got = license_scan.find_licenses(rows, licence_model).collect()
    assert {(r.notice, r.family) for r in got} == set(notices)


def test_pasted_wrapped_unlisted_and_mentioned_licences(spark, licence_model):
    filler = "wandering along the river bank "
    cases = [
        # the usual openings of two licence texts, under a made-up copyright line
        ("Copyright (c) 2021 J. Doe\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\r\n"
         "of this software and associated documentation files, to deal\nin the Software without restriction.", {"MIT"}),
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
         "the following conditions are met:", {"BSD"}),
        ("This work is licensed under a Creative Commons\nAttribution 4.0 International License.", {"CC-BY"}),
        ("Licensed under the Eclipse Public License 2.0.", {"unknown"}),
        ("We read about the MIT License project yesterday.", set()),
        ("Sie kam mit dem Rad und fuhr mit dem Zug.", set()),
        (filler * 400 + "Licensed under CC BY 4.0. " + filler * 400, {"CC-BY"}),
        (filler * 40000 + "\nReleased under the MIT License.", {"MIT"}),  # over 1 MiB
        ("Released under the MIT License.\nLicensed under the Apache License 2.0.", {"MIT", "Apache-2.0"}),
    ]
    assert _licences(spark, licence_model, [text for text, _ in cases]) == [families for _, families in cases]


def test_skipped_paragraphs_hold_no_notice(spark, licence_model):
    """Scoring every paragraph with a known word finds the same as scoring those with a needed word."""
    vocabulary = {w for gram in licence_model.steps.stages[0].vocabulary for w in gram.split(" ")}
    rng = random.Random(5)
    words = sorted(vocabulary)
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 30))) + "." for _ in range(300)]
    texts += [" ".join(rng.choice(sorted(vocabulary - set(licence_model.cues))) for _ in range(25)) for _ in range(300)]
    every_word = licence_model._replace(cues=words)
    assert _licences(spark, licence_model, texts) == _licences(spark, every_word, texts)


def test_no_documents_no_licences(spark, licence_model):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.find_licenses(empty, licence_model).count() == 0
    repeated = spark.createDataFrame([(None, "Released under the MIT License.")] * 2, "doc_id long, text string")
    assert [(r.doc_id, r.family) for r in license_scan.find_licenses(repeated, licence_model).collect()] == [(None, "MIT")]


@pytest.mark.parametrize("operator", [html_text.extract_main_text])
def test_empty_page_table(spark, operator):
    assert operator(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
