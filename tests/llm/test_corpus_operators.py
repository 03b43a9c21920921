"""The corpus operators against brute force, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from postmood.llm import coded, decontamination, html_text, language_id, line_dedup, near_dups, packing, sharding, substring_dedup, vector_dups
from postmood.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, shard string, n_dropped string"


def made_up_texts() -> list[str | None]:
    """Invented word salad with copies, near copies and shared passages."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "tu", "re"]) for _ in range(draw.randint(1, 4)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 120))) for _ in range(25)]
    base = [word() for _ in range(90)]
    near = [" ".join(base[:k] + ["zz"] + base[k + 1 :]) for k in (3, 40, 77)]
    return [*texts, *near, " ".join(base), texts[3], texts[3], texts[8] + " \n\t" + texts[9], None, "", "  ", "x", "　é \x1c", "Q" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "en" if i % 7 else None, f"s{i % 2}" if i % 5 else None, "odd", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_empty_tables(spark, tokenizer_file):
    none = spark.createDataFrame([], SCHEMA)
    assert sharding.shard_documents(none).count() == 0
    assert line_dedup.drop_boilerplate(none).count() == 0
    assert substring_dedup.drop_repeats(none).count() == 0
    assert near_dups.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file).count() == 0


def test_shards(docs, texts):
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    homes, sizes = {}, [0] * 4
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert homes.setdefault(text, r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert max(sizes) == 5001  # the one large text has a shard of its own


def test_boilerplate(spark):
    rows = [(i, f"Menu\nown {i}\n Menu ", "host") for i in range(12)] + [(20, "Menu\nx", "small"), (21, None, "host"), (22, "Menu", None)]
    out = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[3] == ("own 3", 2)
    assert out[20] == ("Menu\nx", 0) and out[21] == (None, 0) and out[22] == ("Menu", 0)


def test_boilerplate_of_small_sites(spark):
    # Invented pages: a site of four, one of two, and one of 40 with a section of five.
    rows = [(i, f"Menu\nown {i}", "four" if i < 4 else "two") for i in range(6)]
    rows += [(i, f"Section\nown {i}" if i < 15 else f"own {i}", "forty") for i in range(10, 50)]
    out = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out == {i: t if s == "two" else f"own {i}" for i, t, s in rows}


def test_a_copied_article_is_no_boilerplate(spark):
    # Invented pages of one site: 20 of their own, 15 copies of an article and 15 copies with a word changed.
    article = [f"Sentence {k} of the story tells what happened at place {k} on that day." for k in range(8)]
    edited = [[x.replace("happened", f"occurred{i}") if k == i % 8 else x for k, x in enumerate(article)] for i in range(15)]
    pages = [[f"Page {i} has a text that no other page has."] for i in range(20)] + [article] * 15 + edited
    rows = [(i, "\n".join(["Menu", *lines]), "host") for i, lines in enumerate(pages)]
    cleaned = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {i: "\n".join(lines) for i, lines in enumerate(pages)}
    kept = near_dups.near_duplicates(cleaned).where("doc_id = component_id").select("doc_id")
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] >= 20) == [20]


def test_repeated_passages(docs, texts):
    words = {i: (t or "").encode().split() for i, t in sorted(texts.items())}
    first: dict = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    removed = 0
    for r in substring_dedup.drop_repeats(docs).collect():
        w = words[r["doc_id"]]
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < r["doc_id"] for j in range(13)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (r["n_words"], r["n_removed"], r["kept"].encode()) == (len(w), len(gone), kept)
        removed += len(gone)
    assert removed > 100


def test_near_duplicates(docs, texts):
    sets, group = {}, {i: i for i in texts}
    for i, t in sorted(texts.items()):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        for j in sets:
            both = len(sets[i] & sets[j])
            if j != i and sets[i] and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dups.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    assert len(set(group.values())) < len(group)


def test_a_pair_that_its_hub_has_ruled_out_is_not_compared_again(spark, monkeypatch):
    words = [f"w{k}" for k in range(400)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:330], *(f"v{k}" for k in range(70))])), (3, "alone")]
    assert set(near_dups.band_keys(near_dups.shingles(rows[0][1].encode()))) & set(near_dups.band_keys(near_dups.shingles(rows[1][1].encode())))
    left, across = [], near_dups._across
    monkeypatch.setattr(near_dups, "_across", lambda mixed: left.append(mixed.count()) or across(mixed))
    got = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(1, 1), (2, 2), (3, 3)]
    assert left == [0]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    words = [f"w{k}" for k in range(200)]
    text = lambda k: " ".join([*words[k:], *(f"v{j}" for j in range(k))])
    rows = [(5, text(0)), (5, text(0)), (7, text(20)), (9, text(40)), (9, text(40)), (None, text(0)), (4, None), (4, ""), (None, None)]
    got = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(i, 196 if t else 0, i if i in (None, 4) else 5) for i, t in rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 30)] + [(90, 70), (70, 80), (5, 5)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(links).collect()} == {**{k: 1 for k in range(2, 31)}, 80: 70, 90: 70}


def test_tokens_packed_and_coded(spark, docs, texts, tokenizer_file, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())

    pieces, capacity, sequences = packing.pack_documents(docs, tokenizer_file, capacity=100).collect(), 100, {}
    for r in pieces:
        own = [*ids[r["doc_id"]], 0]
        assert r["ids_crc32"] == crc(own[r["start"] : r["start"] + capacity])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(pieces) == sum(-(-(len(x) + 1) // capacity) for x in ids.values())

    coded.write_documents(docs, tokenizer_file, f"{scratch_dir}/coded")
    start = 0
    for r in coded.read_coded(spark, f"{scratch_dir}/coded").orderBy("doc_id").collect():
        own = [*ids[r["doc_id"]], 2]
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (start, len(own), np.array(own, "<u4").tobytes())
        start += len(own)


def test_packing_reaches_the_bound_or_comes_near():
    counts = {60: 10, 40: 10, 55: 4, 45: 3, 30: 9, 7: 20}
    plan = packing.plan_sequences(counts, 100)
    assert all(sum(lengths) <= 100 for _, lengths in plan)
    assert sum(times for times, _ in plan) <= packing.least_sequences(counts, 100) + 1


def test_a_coded_section_decodes_alone_and_damage_is_noticed():
    ids = (np.random.default_rng(0).zipf(1.4, 700_000) % 900).astype(np.uint32)
    tables = coded.Frequencies.of({k: int((ids == k).sum()) + 1 for k in range(900)}).tables()
    words, states, places, checksums = coded.encode_block(ids, tables)
    args = (np.frombuffer(words, "<u4"), np.frombuffer(states, "<u8").reshape(-1, coded.LANES), places)
    span = coded.SECTION * coded.LANES
    assert (coded.decode_section(1, len(ids), *args, checksums, tables) == ids[span : 2 * span]).all()
    with pytest.raises(ValueError):
        coded.decode_section(1, len(ids), *args, [0] * len(checksums), tables)


def test_languages(spark):
    draw = random.Random(2)
    say = lambda parts: " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(40))
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ber"]}
    rows = [(i, say(kinds[x]), x) for i, x in enumerate(["aa", "bb"] * 30)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, say(kinds["aa"]), "x"), (2, say(kinds["bb"]), None), (3, None, None), (4, "12 | 3", None)], "doc_id long, text string, score string")
    told = {r["doc_id"]: r for r in language_id.identify(asked, model).collect()}
    assert [told[k]["language"] for k in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert not told[1]["rejected"] and told[3]["rejected"] and 0.5 < told[1]["score"] <= 1


def test_rare_languages_are_learnt_and_noise_is_rejected(spark):
    # Invented languages, one of them rare and with an alphabet of its own, and texts in none of them.
    draw = random.Random(6)
    say = lambda parts: " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(60))
    kinds = {"aa": ["ka", "lo", "mi", "be", "fa", "de"], "bb": ["sch", "ung", "ber", "fe", "cad"], "cc": ["жа", "ло", "ми"]}
    rows = [(i, say(kinds[x]), x) for i, x in enumerate(["aa", "bb"] * 300 + ["cc"] * 4)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20)
    strange = [" ".join(f"{draw.getrandbits(32):08x}" for _ in range(60)), say(["yks", "tää", "hwo", "pyy"])]
    asked = [(k, t) for k, t in enumerate([*(say(kinds[x]) for x in ("aa", "bb", "cc")), *strange])]
    told = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [told[k]["language"] for k in range(3)] == ["aa", "bb", "cc"]
    assert [told[k]["rejected"] for k in range(5)] == [False, False, False, True, True]


def test_benchmark_passages(spark, texts):
    item = " ".join(f"term{k}" for k in range(30))
    edited = item.replace("term7 ", "other ").replace("term20 ", "")
    rows = [(1, f"{texts[1]} {item.upper()} end"), (2, f"start {edited} {texts[4]}"), (3, texts[7]), (4, None), (5, "two words"), (6, "only two words here")]
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(9, item), (8, "two words here"), (7, None), (6, " ")], "item_id long, text string"),
    )
    got = {r["doc_id"]: [(x["item_id"], x["edits"]) for x in r["leaks"]] for r in found.collect()}
    assert got == {1: [(9, 0)], 2: [(9, 2)], 3: [], 4: [], 5: [], 6: [(8, 0)]}


def test_short_benchmark_items_are_found_with_all_their_edits():
    # Invented items, each with as many words added, left out or replaced as permitted.
    draw = random.Random(8)
    items = [[f"w{draw.randrange(10**9)}" for _ in range(7 + k % 20)] for k in range(1000)]
    texts = []
    for words in items:
        text = list(words)
        for at in sorted(draw.sample(range(len(words)), int(0.15 * len(words))), reverse=True):
            text[at : at + 1] = draw.choice([[], ["new"], ["new", words[at]]])
        texts.append(" ".join(["before", *text, "after"]).encode())
    found = decontamination.ItemIndex([(k, " ".join(words)) for k, words in enumerate(items)]).leaks(texts)
    missed = [len(items[k]) for k, leaks in enumerate(found) if k not in [x[0] for x in leaks]]
    assert not [n for n in missed if n < 17] and len(missed) <= 10


def test_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(20, 16))
    vectors = np.concatenate([base, base[:8] + draw.normal(scale=0.12, size=(8, 16)), base[:3]])
    labels = [k % 2 for k in range(20)] + [k % 2 for k in range(8)] + [0, 1, 1]
    rows = [(k, v.tolist(), int(x)) for k, (v, x) in enumerate(zip(vectors, labels))]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, base[0].tolist(), None), (94, [1.0, 2.0], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    got = {r["vec_id"]: r for r in vector_dups.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[k]["n_links"] for k in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[k]["component_id"] == min(np.flatnonzero(near[k])) for k in range(20))
    assert all((got[k[0]]["n_links"], got[k[0]]["component_id"]) == (0, k[0]) for k in odd)


def test_directions_are_drawn_once_and_stay_the_same():
    drawn = vector_dups.directions(64)
    assert vector_dups.directions(64) is drawn and not drawn.flags.writeable
    assert (drawn == np.random.default_rng(64).normal(size=(64, vector_dups.PROJECTIONS))).all()


@pytest.mark.parametrize("size", [0, 1, 255, 256, 700])
def test_collisions_equal_a_plain_count(size):
    draw = np.random.default_rng(size)
    left, right = draw.normal(size=(40, vector_dups.PROJECTIONS)), draw.normal(size=(size, vector_dups.PROJECTIONS))
    right[: size // 2] = left[draw.integers(0, 40, size // 2)] + draw.choice([0, vector_dups.WINDOW, -vector_dups.WINDOW, 0.3], (size // 2, 1))
    for k, odd in zip(range(size // 2, size), (np.nan, np.inf, -np.inf)):
        right[k] = odd
    low, high = left - vector_dups.WINDOW, left + vector_dups.WINDOW
    assert (vector_dups.collisions(left, right) == ((low[:, None] <= right) & (right <= high[:, None])).sum(axis=2)).all()


def test_article_text():
    # An invented page, with an unclosed paragraph and marked parts around the article.
    page = (
        "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>Big &amp; small</h1><p><b>It rained,\n and  rained.<p>Yes.</p>"
        "<div class='share-box'>Share!</div></article><div class='comments'><p>First, I say, first!</p></div><footer>(c)</footer></body></html>"
    )
    assert html_text.article_text(page) == "Big & small\nIt rained, and rained.\nYes."
    assert html_text.article_text("") == html_text.article_text("<script>x()</script>") == ""


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='with-sidebar layout'", "form action=/"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_an_article_in_a_suspect_wrapper_stays(wrapper, element):
    # An invented page.
    text = "It rained on Monday, and on Tuesday it rained again. Nobody minded, as far as we know."
    page = (
        f"<body><{wrapper}><{element}><h1>Rain</h1><p>{text}</p><p>{text}</p></{element}><div class=sidebar><p>Buy an umbrella, now.</p></div>"
        f"</{wrapper.split()[0]}><p>(c) us</p><div id=comments><p>{text} I did mind, though.</p></div></body>"
    )
    assert html_text.article_text(page).startswith(f"Rain\n{text}\n{text}")
    assert "umbrella" not in html_text.article_text(page) and "mind, though" not in html_text.article_text(page)


def test_unmarked_parts_of_an_article_go():
    # An invented page: link list and adverts aren't marked as such.
    text = "It rained on Monday, and on Tuesday, it rained again; nobody minded, as far as we know. " * 3
    page = (
        f"<article><h1>Rain</h1><p>{text}</p><p>Yes.</p><ul><li>Short</li><li>list</li></ul><p><a href=/r>A linked line</a></p><p>{text}</p>"
        "<ul><li><a href=/a>Other news</a></li><li><a href=/b>More news</a></li></ul>"
        "<div><div><span>Umbrellas</span></div><section><div>Half price</div></section></div></article>"
    )
    assert html_text.article_text(page).split("\n") == ["Rain", text.strip(), "Yes.", "Short", "list", "A linked line", text.strip()]


def test_hashed_digest_of_kept_words_is_stable(docs):
    kept = {r["doc_id"]: r["kept"] for r in substring_dedup.drop_repeats(docs.limit(3)).collect()}
    assert len({hashlib.sha256(v.encode()).hexdigest() for v in kept.values()}) == 3


def fewest_sequences(pieces: list[int], capacity: int) -> int:
    """The true optimum, by trying every place for every piece."""
    best, pieces = len(pieces), sorted(pieces, reverse=True)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[k]}:
            left = rooms.copy()
            left[left.index(room)] -= pieces[k]
            place(k + 1, left)
        place(k + 1, [*rooms, capacity - pieces[k]])

    place(0, [])
    return best


def test_packing_needs_no_more_sequences_than_the_optimum():
    draw = random.Random(6)
    cases = [([10, 9, 6, 6, 6, 5, 4, 3, 2], 17)] + [([draw.randint(1, c) for _ in range(draw.randint(1, 9))], c) for c in draw.choices(range(5, 40), k=150)]
    for pieces, capacity in cases:
        plan = packing.plan_sequences(dict(Counter(pieces)), capacity)
        assert sorted(x for times, lengths in plan for _ in range(times) for x in lengths) == sorted(pieces)
        assert all(sum(lengths) <= capacity for _, lengths in plan)
        assert sum(times for times, _ in plan) == fewest_sequences(pieces, capacity)
    assert sum(times for times, _ in packing.plan_sequences({1: 100_000}, 2048)) == 49
    assert sum(times for times, _ in packing.plan_sequences(dict.fromkeys(range(1, 5), 50_000), 2048)) == 245


def test_languages_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        told = language_id.identify(table, language_id.learn_languages(table)).collect()
        assert [(r["language"], r["score"], r["rejected"]) for r in told] == [("und", 0.0, True)] * table.count()


def test_sketches_never_rule_out_a_similar_pair():
    draw = np.random.default_rng(9)
    for size in (1, 7, 150, 9000):
        base = draw.integers(-(1 << 62), 1 << 62, 2 * size)
        sets = [np.unique(np.concatenate([base[:size], base[size : size + k]])) for k in (0, size // 5, size // 3, size)]
        bits = next(near_dups._sketched(iter([pd.Series(sets)])))
        rows = pd.DataFrame([(side, k, k, len(s), len(s), b) for side in (0, 1) for k, (s, b) in enumerate(zip(sets, bits))], columns=["side", "doc", "part", "n", "common", "bits"])
        found = set(near_dups.possible_links(rows).itertuples(index=False, name=None))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                shared = len(np.intersect1d(a, b))
                assert i == j or 100 * shared < 75 * (len(a) + len(b) - shared) or (i, j) in found


def test_articles_keep_marked_words_and_lose_comments():
    """Made-up pages: names like those of adverts on words, wrappers and comments."""
    rain = "<p>It rained all day, and the river rose above its banks. Nobody was hurt, the town said.</p>" * 2
    linked = 'The <a class="related">study</a> shows <em class="search">rain</em>.'
    pages = {
        f"<nav>Menu</nav><article>{rain}<p>{linked}</p></article>": "The study shows rain.",
        f'<article>{rain}<p><span class="notice">Heavy</span> rain fell.</p></article>': "Heavy rain fell.",
        f'<main><h1>Rain</h1>{rain}<p>The end.</p><article class="comment"><p>Nice text, thanks!</p></article></main>': "The end.",
        f'<main><article>{rain}<p>The end.</p><section><article class="comment"><p>Nice, thanks!</p></article></section></article></main>': "The end.",
        f'<article class="comments-enabled">{rain}<p>The end.</p></article>': "The end.",
    }
    for page, last in pages.items():
        lines = html_text.article_text(page).split("\n")
        assert lines[-1] == last and sum("river" in line for line in lines) == 2
