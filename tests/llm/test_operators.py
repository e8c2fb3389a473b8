"""The corpus operators on small invented rows, against brute force, round trips and held-out rows.

All texts here, also those with licence notices, insults or markup, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import reduce
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chainlens.llm import (
    decontamination,
    exact_dedup,
    html_text,
    license_notices,
    near_dedup,
    packing,
    passages,
    quality,
    sharding,
    toxicity,
)
from chainlens.llm.tokens import WordEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SYLLABLES = "ka lo mi ne ru ta vo shi pe zu dra ol".split()


def text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Documents with copies, near copies, nulls, a repeated row, a repeated id and a long text."""
    rng = random.Random(5)
    rows = [(i, text(rng, rng.randint(3, 300))) for i in range(60)]
    for i in range(60, 90):
        words = rows[i - 60][1].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    return rows + [(90, None), (91, ""), (92, " \n "), (None, "no id"), rows[0], (3, "another text"), (93, text(rng, 20_000))]


@pytest.fixture
def docs(spark, texts):
    """With columns whose names the operators use themselves."""
    rows = [(i, t, "en", "x", i) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, digest long").repartition(3)


OPERATORS = [
    license_notices.license_notices,
    exact_dedup.exact_duplicates,
    near_dedup.near_duplicates,
    passages.repeated_passages,
    sharding.sharded,
    lambda d: packing.packed(d, TOKENIZER),
    lambda d: quality.quality(d, d.select("doc_id")),
    lambda d: toxicity.toxicity_scores(d, toxicity.fit_toxicity(d, d.selectExpr("doc_id", "1 toxic"))),
    lambda d: decontamination.contaminated(d, d.selectExpr("doc_id item_id", "text")),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_exact_duplicates(docs, texts):
    ids = defaultdict(list)
    for i, t in texts:
        ids[t or ""].append(i)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(texts) and sum(r["kept"] for r in rows) == len(ids)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): found for t, found in ids.items()}
    for r in rows:
        found = by_hash[r["text_sha256"]]
        assert r["group_size"] == len(found) and r["keep_id"] == max((i for i in found if i is not None), default=None)
    rest = exact_dedup.without_copies(docs)
    assert rest.columns == docs.columns
    assert Counter(r["text"] or "" for r in rest.collect()) == Counter(ids.keys())


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts:
        words = (t or "").lower().split()
        sets[i, t] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i, _ in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (i, _), a in sets.items():
        for (j, _), b in sets.items():
            if a and None not in (i, j) and 100 * len(a & b) >= 85 * len(a | b) and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    rows = near_dedup.near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows) == Counter(
        (i, len(sets[i, t]), find(i)) for i, t in texts
    )


def test_near_duplicates_across_blocks(docs, monkeypatch):
    whole = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK", 100)
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == whole


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(204)]
    rows = [(1, " ".join(words))]
    for doc_id, changes in ((2, 4), (3, 6)):  # 180 of 220 shingles shared, and 170 of 230
        changed = {20 + 30 * i for i in range(changes)}
        rows.append((doc_id, " ".join(f"other{doc_id}" if i in changed else w for i, w in enumerate(words))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}


def test_repeated_passages_round_trip(spark):
    shared = text(random.Random(1), 12)
    rows = [(1, f"one\n{shared}\ntwo"), (2, f"{shared.upper()}  \nthree"), (3, f"four\n{shared}"), (4, None), (5, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(docs, min_words=1)
    assert {(r["doc_id"], r["start"], r["first_doc_id"], r["first_start"]) for r in found.collect()} == {(2, 0, 1, 4), (3, 5, 1, 4), (5, 0, 1, 0)}
    rest = {r["doc_id"]: r for r in passages.without_passages(docs, found).collect()}
    assert {i: r["text"] for i, r in rest.items()} == {1: rows[0][1], 2: "three", 3: "four\n", 4: None, 5: ""}
    for i, original in rows:
        assert "".join(original[s["start"] : s["end"]] for s in rest[i]["spans"]) == (rest[i]["text"] or "")


def test_short_lines_make_a_passage(spark):
    verse = "ka lo mi\n\nne ru\n新しい歌を歌おう"
    docs = spark.createDataFrame([(1, f"one\n{verse}"), (2, f"{verse}\n\ntwo"), (3, "three\nka lo mi\nfour")], "doc_id long, text string")
    found = passages.repeated_passages(docs, min_words=6)
    assert {(r["doc_id"], r["start"], r["end"], r["first_start"]) for r in found.collect()} == {(2, 0, len(verse) + 2, 4)}


def test_passages_of_fifty_words(spark, docs, texts):
    """Every text that shares 50 words in a row with an earlier one is found, wherever in its lines; no text without 20 such words is."""
    rng = random.Random(8)
    line = lambda n: " ".join(w + rng.choice(["", "", "", "", ",", "."]) for w in text(rng, n).split())
    rows = [(i, line(rng.randint(60, 300))) for i in range(60)]
    for i in range(60, 120):
        words = rows[i - 60][1].split()
        n = rng.choice([5, 15, 50, 60])
        at = rng.randrange(max(1, len(words) - n))
        rows.append((i, f"{line(30)} {' '.join(words[at : at + n])} {line(30)}"))

    def seen(n: int) -> set[int]:
        earlier, again = set(), set()
        for i, t in rows:
            words = re.findall(r"\w+", t)
            runs = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}
            if runs & earlier:
                again.add(i)
            earlier |= runs
        return again

    found = {r["doc_id"] for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(seen(50)) > 20 and seen(50) <= found <= seen(20)
    repeats = {r["doc_id"] for r in passages.repeated_passages(docs, min_words=1).collect()}
    lines = Counter(t for _, t in set(texts) if t and t.strip())
    assert None not in repeats and {i for i, t in texts if t and lines[t] > 1 and i is not None and i >= 60} <= repeats


def test_license_notices(spark):
    rows = [
        (1, "Under the GNU General Public License; see the gnu general public license."),
        (2, "Lisensed under the Apache Licence, Version 2"),
        (3, "Licensed under CC BY-NC 4.0"),
        (4, "a license to drive"),
        (5, None),
    ]
    found = {r["doc_id"]: r for r in license_notices.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[1][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")] == [12, 2, 2, 8, "gpl"]
    assert (found[2]["n_base"], found[2]["labels"]) == (0, "apache") and 0 < found[2]["score"] < 1
    assert found[2]["notices"][0]["first_word"] == 0 and found[2]["notices"][0]["edits"] == 2
    assert found[3]["labels"] == "cc-by,cc-by-nc"
    assert found[4]["labels"] == found[5]["labels"] == "" and found[5]["n_words"] == 0


def test_decontamination(spark):
    rng = random.Random(2)
    item = text(rng, 40).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = [
        (1, f"{text(rng, 50)} {' '.join(item)} {text(rng, 9)}"),
        (2, f"{text(rng, 7)}, {' '.join(changed)}"),
        (3, " ".join(item[:8]) + text(rng, 60)),
        (4, text(rng, 500)),
        (5, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows.keys() == {1, 2} and (rows[1]["first_word"], rows[1]["n_words"]) == (50, 40)


def test_decontamination_finds_every_allowed_substitution(spark):
    rng = random.Random(8)
    items, rows = [], []
    for n in range(1, 16):
        item = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for changed in combinations(range(n), n // 5):
            passage = " ".join("other" if i in changed else w for i, w in enumerate(item))
            rows.append((100 * len(rows) + n, f"{text(rng, 3)} {passage} {text(rng, 3)}"))
    item = [f"long{i}" for i in range(60)]
    items.append((60, " ".join(item)))
    rows.append((100 * len(rows) + 60, " ".join(w if i % 5 else "other" for i, w in enumerate(item))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i % 100) for i, _ in rows}


def test_shards(docs, texts):
    rows = sharding.sharded(docs, shards=7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and {len(s) for s in slots.values()} <= {len(texts) // 7, len(texts) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_moves_few_rows():
    counts = {cell: 10 for cell in range(sharding.CELLS)}
    owner = [{c: s for c, *_, s, _ in sharding.deal(counts, n)} for n in (8, 9)]
    assert np.mean([owner[0][c] != owner[1][c] for c in counts]) < 0.4


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.packed(docs, TOKENIZER, size=512).collect()
    sequences, pieces = defaultdict(list), Counter()
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]] += 1
    want = Counter()
    for i, t in texts:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 512):
            part = np.array(ids[k : k + 512], "<u4")
            want[i, k // 512, k, len(part), zlib.crc32(part.tobytes())] += 1
    assert pieces == want
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= 1.03 * sum(r["length"] for r in rows) / 512 + 1


def test_grouping_wins_ties():
    counts = {300: 40, 212: 40}
    plans = {g: packing.pack_counts(counts, 512, g) for g in packing.GROUPS}
    assert plans[0][0] == plans[8][0] and plans[0][1] != plans[8][1]
    assert packing.fewest_sequences(counts, 512) == plans[8]


def test_word_encoder_equals_the_tokenizer():
    tokenizer, encoder = Tokenizer.from_file(TOKENIZER), WordEncoder(TOKENIZER)
    for odd in ["It's 12½ ok\u0085 x²", "<|endoftext|> a", "ΣΑΣ ΟΔΟΣ", "İstanbul éa ﬁ", "a\x1cb 日本語 ١٢", "'S DON'T", " \n ", ""]:
        ids = tokenizer.encode(odd, add_special_tokens=False).ids
        assert encoder.encode(odd) == np.array(ids, "<u4").tobytes()


def test_quality_keeps_good_text(spark):
    rng = random.Random(3)
    good = [(i, text(rng, 80), "en") for i in range(120)]
    bad = [(200 + i, " ".join(w.upper() + "%%#" for w in text(rng, 80).split()), "en") for i in range(10)]
    docs = spark.createDataFrame([*good, *bad, (300, None, None)], "doc_id long, text string, lang string")
    judged = {r["doc_id"]: r["kept"] for r in quality.quality(docs, docs.filter("doc_id < 60").select("doc_id")).collect()}
    assert {i for i, kept in judged.items() if kept} == {i for i, *_ in good}


def test_ngram_shares_add_up(spark):
    """After each context, all characters together have a probability of 1."""
    known = text(random.Random(4), 500)
    chars = sorted({"\n", *known})
    contexts = {known[i : i + 3] for i in range(0, 300)} | {"\n\n\n", "zzz"}
    asked = [(c + last,) for c in contexts for last in chars]
    model = quality.fit_ngrams(spark.createDataFrame([(known,)], "text string"), spark.createDataFrame(asked, "text string"))
    bits = {r["code"]: r["bits"] for r in model.collect()}
    totals = [sum(2.0 ** -bits[quality.ngrams(c + last)[-1]] for last in chars) for c in contexts]
    assert len(totals) > 50 and np.allclose(totals, 1, atol=1e-3)


def test_ngrams_tell_all_characters_apart():
    """Also capitals, digits, other scripts and characters beyond 16 bits."""
    words = ["word", "Word", "wor1", "wor2", "слов", "слон", "漢字漢字", "漢字漢学", "ab😀", "ab😁"]
    assert len({int(quality.ngrams(w)[-1]) for w in words}) == len(words)


@pytest.mark.parametrize("head", [0, 100, quality.HEAD])
def test_perplexity_equals_the_mean_information(spark, head):
    """However many n-grams are broadcast or joined, it equals a plain mean over the characters, repeated rows and ids included."""
    rng = random.Random(8)
    rows = [(i % 30, text(rng, rng.randint(1, 60)), "en") for i in range(40)] + [(50, "слово 😀", None), (None, "no id", "en"), (51, "", "en")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string").repartition(3)
    model = quality.fit_ngrams(docs.filter("doc_id < 10"), docs)
    bits = {r["code"]: r["bits"] for r in model.collect()}
    expected = [(i, lang, len(t), float(2 ** np.mean([bits[c] for c in quality.ngrams(t).tolist()])) if t else -1.0) for i, t, lang in [*rows, rows[0]]]
    found = [(r["doc_id"], r["lang"], r["n_chars"], r["perplexity"] or -1.0) for r in quality.perplexities(docs, model, head).collect()]
    for one, other in zip(sorted(expected, key=str), sorted(found, key=str), strict=True):
        assert one[:3] == other[:3] and one[3] == pytest.approx(other[3], rel=1e-4)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, 60) + (f" you {rng.choice(['blockhead', 'nitwit'])} " if i % 3 == 0 else " ") + text(rng, 9)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = docs.filter("doc_id < 200").selectExpr("doc_id", "int(doc_id % 3 = 0) toxic")
    scored = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)).filter("doc_id >= 200").collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 == 0 and r["doc_id"] < 300) for r in scored]) > 0.95


def test_toxicity_does_not_depend_on_the_sample_balance(spark):
    rng = random.Random(7)
    rows = [(i, "a plain text" + (" you nitwit" if rng.random() < (0.7 if i % 10 == 0 else 0.1) else "")) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) toxic")
    for texts in (docs, docs.selectExpr("doc_id", "'same' text")):
        model = toxicity.fit_toxicity(texts, labels, max_rows=100)
        assert abs(np.mean([model.score(r["text"]) for r in texts.collect()]) - 0.1) < 0.03


PAGE = """<html><head><title>x</title><script>var a="</p>";</script></head><body><header>Site</header><nav><ul><li><a href=1>One</a></ul></nav>
<div class="cookie-notice">We bake</div><article><h1>Head &amp; {0}</h1><p><b>First</b>  {0}<br><p>Second\n{0}<form>Name</form></article>
<aside>Side</aside><section class="comments"><article><p>Nice!</article></section><footer>&copy;</footer>"""


def test_page_texts(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i)) for i in range(5)]
    rows += [(9, None, None), (10, "http://b.example/", "<div><a>menu</a></div><div>Plain &lt;text&gt;</div>")]
    found = {r["page_id"]: r for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i]["text"] == f"Head & {i}\nFirst {i}\nSecond {i}" for i in range(5))
    assert found[9]["text"] == "" and found[10]["text"] == "Plain <text>" and found[10]["n_chars"] == 12


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single no-sidebar"><nav>Menu</nav><p>Text {0}</p></body>',
        '<body><form id="page"><div class="menu">Menu</div><div><p>Text {0}</p></div></form><div>Imprint</div></body>',
        '<body><div class="with-sidebar"><article class="post category-social"><p>Text {0}</p></article><div class="sidebar">Side</div></div></body>',
        '<body><div class="has-comments"><main><p>Text {0}</p></main></div></body>',
        '<body><div><p>Text {0}</p></div><div class="comments"><article><p>Nice {0}</p></article></div></body>',
    ],
)
def test_frame_words_around_the_article(page):
    pages = [page.format(i) for i in range(4)]
    slots = html_text.content_slots(reduce(html_text.align, map(html_text.page_wrapper, pages)))
    assert [html_text.main_text(p, slots) for p in pages] == [f"Text {i}" for i in range(4)]


@pytest.mark.parametrize("copies", [1, 2, 3, 50])
def test_copies_of_a_page_keep_their_text(copies):
    page, other = "<body><h1>Head</h1><div>Some <i>text</i></div></body>", "<body><ul><li>Else</li></ul></body>"
    slots = html_text.content_slots(reduce(html_text.align, map(html_text.page_wrapper, [page] * copies + [other])))
    assert html_text.main_text(page, slots) == "Head\nSome text"


def test_a_paragraph_that_different_pages_share():
    pages = [f"<title>{i}</title><p>Same</p>" for i in range(5)] + ["<p>Same</p><div>Own</div>"]
    slots = html_text.content_slots(reduce(html_text.align, map(html_text.page_wrapper, pages)))
    assert [html_text.main_text(p, slots) for p in pages] == ["Same"] * 5 + ["Own"]


def test_prose_under_frame_words_and_linked_paragraphs():
    page = '<article><p>Text {0}</p><section class="related-work"><p>Others {0}</p></section><div class="related"><p><a>More {0}</a></p></div></article>'
    linked = "<div><p>Text {0}</p><p><a>Source {0}</a></p></div><div><a>Menu {0}</a></div>"
    for form, expected in ((page, "Text 1\nOthers 1"), (linked, "Text 1\nSource 1")):
        pages = [form.format(i) for i in range(4)]
        slots = html_text.content_slots(reduce(html_text.align, map(html_text.page_wrapper, pages)))
        assert html_text.main_text(pages[1], slots) == expected


def test_wrappers_do_not_grow_with_numbered_ids():
    pages = [f'<div id="post-{i}" class="post p{i:x}0"><p>Text {i}</p></div>' for i in range(50)]
    wrapper = reduce(html_text.align, map(html_text.page_wrapper, pages))
    assert len(wrapper[3]) == 1
    assert html_text.main_text(pages[7], html_text.content_slots(wrapper)) == "Text 7"


def test_a_single_page_within_a_form():
    page = "<body><form><p>Text</p></form></body>"
    assert html_text.main_text(page, html_text.content_slots(html_text.page_wrapper(page))) == "Text"


def test_wrapper_of_aligned_pages():
    one, two = "<p>a<p>b<hr><div>x</div>", "<p>a<div>x</div>"
    wrapper = html_text.align(html_text.page_wrapper(one), html_text.page_wrapper(two))
    assert html_text.expression(wrapper).startswith("(<p>") and wrapper[3]["div"][3]["#"][2] is not None


def test_quality_keeps_good_text_of_a_rare_language(spark):
    """One language has hundreds of trusted documents, another a handful; good text of both stays."""
    rng = random.Random(11)
    other = lambda n: " ".join("".join(rng.choices(["øk", "yf", "wåg", "jub", "xi", "qen"], k=rng.randint(1, 3))) for _ in range(n))
    rows = [(i, text(rng, 80), "common") for i in range(300)] + [(i, other(80), "rare") for i in range(300, 400)]
    noise = [(i, "".join(rng.choices("0123456789#%&@=", k=400)), rng.choice(["common", "rare"])) for i in range(400, 420)]
    docs = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string")
    judged = {r["doc_id"]: r["kept"] for r in quality.quality(docs, docs.filter("doc_id < 250 or doc_id between 300 and 304").select("doc_id")).collect()}
    for ids in (range(250, 300), range(305, 400)):
        assert sum(judged[i] for i in ids) >= 0.95 * len(ids)
    assert sum(judged[i] for i in range(400, 420)) <= 2


def test_null_text_equals_an_empty_one(spark):
    docs = spark.createDataFrame([(3, None, 1), (3, "", 2), (4, "x", 3)], "doc_id long, text string, named_id long")
    assert sorted(r["doc_id"] for r in exact_dedup.without_copies(docs).collect()) == [3, 4]


def test_pipeline_on_odd_rows(spark, texts, tmp_path):
    """The whole pipeline runs with nulls, repeats and columns named like its own, and on empty tables."""
    rows = [(i, t, "en", None, i, i, i) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, named_id long, text_key long")
    labels = docs.selectExpr("doc_id", "1 quality", "0 toxic").filter("doc_id < 60").distinct()
    benchmark = spark.createDataFrame([(1, texts[0][1]), (2, None), (3, "the")], "item_id long, text string")
    for name, n in (("full", 10**6), ("empty", 0)):
        for table, df in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
            df.limit(n).write.parquet(str(tmp_path / name / f"{table}.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    ids = {r["doc_id"] for r in placed}
    assert 93 in ids and 0 not in ids and len(ids) > 40
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
