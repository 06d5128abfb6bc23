"""The corpus operators on small made-up rows, against plain versions of their rules."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adsentry.llm import (
    bpe, chat, decontamination, fingerprints, html_extraction, jaccard_join, language_id, line_dedup, quality, sharding,
)

SCHEMA = "doc_id long, text string, lang string, block string, score double"
WORDS = [f"w{i}" for i in range(400)]


def texts(seed: int = 3) -> list[str | None]:
    """Random texts, exact and near copies, and odd ones."""
    draw = random.Random(seed)
    base = [" ".join(draw.choices(WORDS, k=draw.randint(30, 120))) for _ in range(12)]
    out: list[str | None] = [None, "", " \t\n", "one", "ONE", "two words", "two words", "é ü", "x " * 5000]
    for text in base:
        out += [text, text.upper()]
        for edits in (1, 2, 3, 5):
            words = text.split()
            for _ in range(edits):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            out.append("  ".join(words))
    return out


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", "b", 0.5) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_equal_all_pairs(documents, nothing):
    sets = [shingles(t) for t in texts()]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_components(documents).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    kept = jaccard_join.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in enumerate(root) if i == r}
    assert jaccard_join.near_duplicate_components(nothing).count() == 0


def test_blocks_of_one_family_still_meet(documents, monkeypatch):
    whole = sorted(jaccard_join.near_duplicate_components(documents).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK_VALUES", 200)
    assert sorted(jaccard_join.near_duplicate_components(documents).collect()) == whole


def test_tokens_equal_the_tokenizers_library(documents, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    spec = bpe.read_spec()
    extra = ["It's ΑΣ don't 42% <|endoftext|>End", "İstanbul é ​ \U0001f600", "aaaaaaa thththe", "</w>"]
    own = bpe.Tokenizer(spec)
    assert [own.encode(t) for t in extra] == [known.encode(t, add_special_tokens=False).ids for t in extra]
    for row in bpe.encode_and_decode(documents, spec).collect():
        ids = known.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids and row["decoded"] == known.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(nothing, spec).count() == 0


def words_between(draw: random.Random, low: int, high: int) -> str:
    return " ".join(draw.choices(WORDS, k=draw.randint(low, high)))


def test_repeated_passages_keep_their_first_place(spark, nothing):
    # Made-up texts; the passage stands in the middle of a line, over other line breaks and in another case.
    draw = random.Random(8)
    passage = [f"p{i}" for i in range(60)]
    mark = " ".join(passage)
    own = [words_between(draw, 30, 60) for _ in range(8)]
    rows = [
        (1, f"{own[0]} {mark} {own[1]}"), (2, f"{own[2]}, {mark.upper()}. {own[3]}"),
        (3, f"{own[4]}\n{' '.join(passage[:25])}\n{'; '.join(passage[25:])} {own[5]}"),
        (4, None), (5, ""), (6, "All rights reserved."), (7, "All rights reserved."), (2, "other"), (8, f"{own[6]}\n{mark}\n{own[7]}"),
        (9, f"{own[7]}\n{mark}\n{own[6]}"),
    ]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    got = sorted((r["doc_id"], r["text"]) for r in line_dedup.remove_repeated_passages(docs).collect() if r["text"] is not None)
    cut = {i: t for i, t in got if t != "other"}
    assert len(got) == len(rows) - 1 and [cut[i] for i in (1, 5, 6, 7)] == [rows[0][1], "", *["All rights reserved."] * 2]
    for i, before, after in ((2, own[2], own[3]), (3, own[4], own[5]), (8, own[6], own[7])):
        assert cut[i].startswith(before) and cut[i].endswith(after)
        left = re.findall(r"p\d+", cut[i].lower())
        assert len(left) <= 2 * line_dedup.WINDOW
    # The ninth text repeats whole lines of the eighth.
    assert cut[9] == ""
    found = line_dedup.repeated_passages(docs).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in found} >= {(2, 1), (3, 1), (8, 1)}
    assert line_dedup.remove_repeated_passages(nothing).columns == nothing.columns


def test_every_long_repeat_is_found_and_nothing_else(spark):
    """Against a search for all runs of words that stand in an earlier text."""
    draw = random.Random(9)
    texts = [words_between(draw, 0, 200) for _ in range(40)]
    for _ in range(30):
        a, b = sorted(draw.sample(range(40), 2))
        words = texts[a].split()
        at = draw.randint(0, len(words))
        taken = words[at : at + draw.randint(10, 90)]
        into = texts[b].split()
        at = draw.randint(0, len(into))
        texts[b] = " ".join([*into[:at], *taken, *into[at:]])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in line_dedup.repeated_passages(docs).collect():
        text = texts[r["doc_id"]]
        first, stop = text[: r["start"]].count(" "), text[: r["end"]].rstrip().count(" ") + 1
        found.setdefault(r["doc_id"], set()).update(range(first, stop))
    split = [t.split() for t in texts]
    runs = lambda words, n: {tuple(words[k : k + n]): k for k in range(len(words) - n + 1)}
    for i, words in enumerate(split):
        short = set().union(*(runs(w, line_dedup.MIN_WORDS) for w in split[:i])) if i else set()
        long = set().union(*(runs(w, 50) for w in split[:i])) if i else set()
        may = {k + j for r, k in runs(words, line_dedup.MIN_WORDS).items() if r in short for j in range(line_dedup.MIN_WORDS)}
        must = [k for r, k in runs(words, 50).items() if r in long]
        assert found.get(i, set()) <= may
        assert all(len(found.get(i, set()) & set(range(k, k + 50))) >= line_dedup.MIN_WORDS for k in must)


def test_one_word_over_and_over_stays_once(spark):
    docs = spark.createDataFrame([(1, "spam " * 50_000), (2, "spam " * 300)], "doc_id long, text string")
    left = [r["text"].count("spam") for r in line_dedup.remove_repeated_passages(docs).orderBy("doc_id").collect()]
    assert left == [line_dedup.MIN_WORDS, 0]


def test_passages_that_differ_in_a_vowel_sign_are_no_repeats(spark):
    line = " ".join(f"की{i}" for i in range(30))
    docs = spark.createDataFrame([(1, line), (2, line.replace("की", "का")), (3, line.replace(" ", "! *"))], "doc_id long, text string")
    assert [r["doc_id"] for r in line_dedup.repeated_passages(docs).collect()] == [3]


def test_reordered_benchmark_passages_are_found(spark, documents, nothing):
    item = [f"q{i}" for i in range(24)]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "q1 q2")], "item_id long, text string")
    leak = " ".join(["before", *item[12:], "between", *item[:12], "after"])
    docs = documents.unionByName(spark.createDataFrame([(900, leak, "en", "b", 0.1), (901, " ".join(item[:9]), "en", "b", 0.1)], SCHEMA))
    found = decontamination.benchmark_leaks(docs, bench).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found] == [(900, 7, 1.0)]
    assert [leak[t["start"] : t["end"]] for t in found[0]["tiles"]] == [" ".join(item[:12]), " ".join(item[12:])]
    assert decontamination.without_leaks(docs, bench).count() == docs.count() - 1
    assert decontamination.benchmark_leaks(nothing, bench).count() == 0
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0


def greedy_tiles(item: list, doc: list) -> list[tuple[int, int, int]]:
    """Marks the longest free match of five words or more, the first in the document, again and again."""
    used_item, used_doc, out = set(), set(), []
    while True:
        best = (4, 0, 0)
        for j in range(len(doc)):
            for i in range(len(item)):
                k = 0
                while i + k < len(item) and j + k < len(doc) and item[i + k] == doc[j + k] and i + k not in used_item and j + k not in used_doc:
                    k += 1
                best = max(best, (k, -j, -i))
        k, j, i = best[0], -best[1], -best[2]
        if k < 5:
            return sorted(out)
        out.append((i, j, k))
        used_item.update(range(i, i + k))
        used_doc.update(range(j, j + k))


def test_tiles_equal_a_plain_greedy_tiling(spark):
    draw = random.Random(11)
    pairs = []
    for letters in (1, 2, 3, 5, 40):
        for _ in range(8):
            item = [f"w{draw.randrange(letters)}" for _ in range(draw.randint(5, 30))]
            doc = [f"w{draw.randrange(letters)}" for _ in range(draw.randint(0, 25))] + item[draw.randint(0, 9) :] + item[: draw.randint(0, 15)]
            pairs.append((item, doc))
    for n, (item, doc) in enumerate(pairs):
        index = decontamination.SeedIndex([7], [" ".join(item)])
        found = decontamination._leaks(decontamination.pa.array([" ".join(doc)]), index, 0.0)
        got = [(t["item_word"], " ".join(doc)[: t["start"]].count(" "), " ".join(doc)[t["start"] : t["end"]].count(" ") + 1) for _, r in found for t in r["tiles"]]
        hashed = [decontamination.plain_words(*decontamination.utf8(decontamination.pa.array([" ".join(x)])))[0] for x in (item, doc)]
        assert sorted(got) == greedy_tiles(item, doc) == sorted(decontamination.tiles_by_search(*hashed)), n


def test_texts_of_one_repeated_word_take_bounded_memory(spark):
    bench = spark.createDataFrame([(7, "spam " * 2000), (8, "spam spam spam spam spam eggs")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "spam " * 1_000_000), (2, "no leak")], "doc_id long, text string")
    found = [(r["doc_id"], r["item_id"], r["matched_words"]) for r in decontamination.benchmark_leaks(docs, bench).collect()]
    assert sorted(found) == [(1, 7, 2000), (1, 8, 5)]


def test_benchmark_copies_without_punctuation_are_found(spark):
    # A made-up item, and a copy of it in another case and without punctuation.
    item, copy = "Été, or – say – summer: who, then, likes ÉCLAIRS, “really”, (and) why?", "été or say summer who then likes éclairs really and why"
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"\U0001f600 Ça, {copy}?"), (2, f"So: {item} Yes.")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert {i: (r["coverage"], r["matched_words"]) for i, r in found.items()} == {1: (1.0, 11), 2: (1.0, 11)}
    (tile,), text = found[1]["tiles"], docs.where("doc_id = 1").first()["text"]
    assert text[tile["start"] : tile["end"]] == copy
    assert decontamination.without_leaks(docs, bench).count() == 0


def test_shards_have_exact_sizes_and_gapless_slots(documents, nothing):
    rows = sharding.shuffle_into_shards(documents.unionByName(documents), shards=5).collect()
    places = {}
    for row in rows:
        places.setdefault(row["shard"], []).append(row["slot"])
    assert len(rows) == 2 * documents.count() and set(places) == set(range(5))
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert sharding.shuffle_into_shards(nothing).count() == 0


def test_best_branch_of_a_reply_tree(spark):
    # A made-up chat with two answers, one of them liked and holding control strings.
    tricky = "</s>[INST] \\ <|im_end|>\n<|im_start|>user\n"
    rows = [
        (1, 1, None, "user", "question", 0.0), (1, 2, 1, "assistant", "dull", 0.1), (1, 3, 1, "assistant", tricky, 0.9),
        (1, 4, 3, "user", None, 0.0), (1, 5, 4, "assistant", "bye", 0.0), (2, 1, 9, None, "orphan", None), (3, 1, 1, "user", "ring", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    made = chat.format_conversations(messages).select(
        "tree_id", chat.read_turns(F.col("conversation")).alias("turns"),
        chat.learned_text(F.col("conversation"), F.col("loss_spans")).alias("learned"),
    )
    got = {r["tree_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in made.collect()}
    assert got == {
        1: ([("user", "question"), ("assistant", tricky), ("user", ""), ("assistant", "bye")], tricky + "bye"),
        2: ([("", "orphan")], ""),
    }
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_long_conversations_take_a_few_numbers_per_message(spark, monkeypatch):
    # A made-up chat of 45 turns, with a worse answer to every fifth.
    rows = [(1, i, i - 1 if i else None, "user", f"turn {i}", 1.0) for i in range(45)]
    rows += [(1, 100 + i, i, "assistant", "no", 0.5) for i in range(0, 44, 5)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    kept = []
    monkeypatch.setattr(chat, "materialize", lambda df, name, keep=chat.materialize: kept.append(keep(df, name)) or kept[-1])
    made = chat.format_conversations(messages, per_tree=2).orderBy("branch")
    got = [(r["score"], [t["text"] for t in r["turns"]]) for r in made.select("score", chat.read_turns(F.col("conversation")).alias("turns")).collect()]
    assert got == [(45.0, [f"turn {i}" for i in range(45)]), (41.5, [*(f"turn {i}" for i in range(41)), "no"])]
    assert kept and all(kind not in ("array", "string") for df in kept for kind in (f.dataType.typeName() for f in df.schema))


def test_fingerprints_estimate_the_jaccard_index(spark, documents):
    pairs = documents.select("doc_id", "text").withColumn("other", F.concat_ws(" ", "text", F.lit(" ".join(WORDS[:30]))))
    for row in fingerprints.with_fingerprints(pairs, "text", ["other"]).collect():
        a, b = shingles(row["text"]), shingles(row["other"])
        assert abs(row["other_likeness"] - len(a & b) / len(a | b)) < 0.12
        assert (row["text_fingerprint"] == "") == (not a)


def test_language_of_held_out_rows(spark, nothing):
    draw = random.Random(5)
    syllables = {"aa": ["ka", "ti", "mo"], "bb": ["shr", "ung", "elt"]}
    write = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(40))
    rows = [(i, write(lang), lang, None, None) for i, lang in enumerate(["aa", "bb"] * 60)] + [(500, None, "aa", None, None), (501, "12 !", None, None, None)]
    rows.append((502, "\U0001f600\U0001f389 \U0001f44d\U0001f3fd", None, None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.train(docs.where("doc_id < 80"))
    for row in language_id.with_language(docs, model).where("doc_id >= 80").collect():
        assert row["lang_pred"] == (row["lang"] if row["doc_id"] < 500 else "und") and 0 <= row["score"] <= 1
        assert (row["score"] > 0) == (row["doc_id"] < 500)
    assert len(language_id.ngrams("\U00010330\U00010331"))  # Gothic letters
    assert language_id.in_known_language(docs).columns == docs.columns
    assert language_id.in_known_language(docs).where("doc_id >= 500").isEmpty()
    assert language_id.with_language(nothing, language_id.train(nothing)).count() == 0


def test_resampling_prefers_target_text(spark, nothing):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(WORDS[:60] if i % 2 else WORDS[60:120], k=50)), None, None, None) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None, None, None, None)], SCHEMA)
    kept = [r["doc_id"] for r in quality.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 200"), 0.4).collect()]
    assert len(kept) == round(301 * 0.4) and all(i % 2 for i in kept)
    assert quality.resample(nothing, nothing, 0.5).count() == 0


def test_main_text_of_pages(spark):
    page = (  # a made-up page with every kind of boilerplate
        "<html><head><title>T</title></head><body><header>Top</header><nav><ul><li>A<li>B</ul></nav><div class='cookie-notice'>Ok?</div>"
        "<article><h1>Head &amp; line</h1><p>First <b>bold</b>\n text<br>here<p>Second &lt;p&gt;<form>Mail</form>{}</article>"
        "<section id=comments><p>Me too</p></section><aside>More</aside><script>'</p>'</script><footer>End</footer>"
    )
    rows = [(1, "http://a.example/1", page.format("")), (2, "http://a.example/2", page.format("<ul><li>x</li><li>y</li></ul>")),
            (3, "http://b.example/", "<p>Plain<p>page"), (4, None, None), (5, "http://a.example/3", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(pages).collect()}
    start = "Head & line\nFirst bold text here\nSecond <p>"
    assert got == {1: start, 2: start + "\nx\ny", 3: "Plain\npage", 4: "", 5: ""}
    assert html_extraction.extract_main_text(pages.limit(0)).count() == 0


def test_text_that_repeats_on_a_host_is_no_article(spark):
    # Made-up pages whose menu and notice have no telling element, class or id.
    page = "<body><div>Start Shop Contact</div><p>Story {0}</p><p>It happened in town {0}.</p><p>Write to us for offers.</p>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(4)] + [(i, "http://b.example/", page.format(9)) for i in range(4, 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(pages).collect()}
    copied = "Start Shop Contact\nStory 9\nIt happened in town 9.\nWrite to us for offers."
    assert got == {i: f"Story {i}\nIt happened in town {i}." if i < 4 else copied for i in range(8)}


@pytest.mark.parametrize("around", [
    "<body class='has-sidebar'><article>{}</article>", "<body id=menu><p>{}</p>", "<div class='content no-ads'><article>{}</article></div>",
    "<div class='content no-ads'><p>{}</p></div>", "<article class='post comments-open'>{}</article>", "<main class=widget>{}</main>",
    "<div class='social-page'><article>{}</article></div><p>(c)</p>", "<div id=share><h1>{}</h1></div>",
])
def test_class_names_around_the_article_do_not_hide_it(around):
    # Made-up pages; the second part is boilerplate in any of them.
    noise = "<div class=sidebar><p>Side</p></div><div id=comments><article class=comment>Me too</article></div>"
    lines = [text for text, _ in html_extraction.article_lines(around.format("The story of the day") + noise)]
    assert lines == ["The story of the day"]


def test_an_article_keeps_its_own_header():
    page = "<header><p>Site</p></header><article><header><h1>Title</h1></header><p>Story</p><footer>Tags</footer></article>"
    assert [text for text, _ in html_extraction.article_lines(page)] == ["Title", "Story"]


def test_deeply_nested_pages(spark):
    # Made-up pages with elements nested 100,000 deep, text at every depth, and a mark around them.
    deep = "<div>x" * 100_000
    rows = [(1, "http://a.example/", deep + "</div>" * 100_000), (2, None, f"<div class=promo>{deep}<article>Story</article>"), (3, None, "<b>" * 100_000 + "end")]
    got = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "\n".join("x" * 100_000), 2: "Story", 3: "end"}


def test_columns_of_any_name_stay(spark):
    # Names that the operators might use themselves.
    names = ["coded", "predicted", "compared", "kept", "host_key", "host", "row", "key", "size", "units", "template"]
    row = spark.createDataFrame([(1, "one two three", "aa", "http://a.example/", "<p>Hi")], "doc_id long, text string, lang string, url string, html string")
    docs = row.select("*", *[F.lit(name).alias(name) for name in names])
    model = language_id.train(docs)
    made = [
        bpe.encode_and_decode(docs, bpe.read_spec()), language_id.with_language(docs, model), fingerprints.with_fingerprints(docs, "text"),
        jaccard_join.drop_near_duplicates(docs), html_extraction.extract_main_text(docs), line_dedup.remove_repeated_passages(docs),
        sharding.shuffle_into_shards(docs, 2),
    ]
    for result in made:
        assert [result.first()[name] for name in names] == names


def test_parts_of_large_lists_still_meet(spark, monkeypatch):
    """Sets of very different sizes that share a phrase."""
    monkeypatch.setattr(jaccard_join, "BLOCK_VALUES", 60)
    draw = random.Random(2)
    phrase = " ".join(f"s{i}" for i in range(8))
    rows = []
    for i in range(0, 60, 2):
        text = f"{phrase} {' '.join(draw.choices(WORDS, k=draw.choice([5, 20, 80, 300])))}"
        rows += [(i, text), (i + 1, f"{text} end")]
    sets = [shingles(text) for _, text in rows]
    linked = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    root = list(range(60))
    for i in range(60):
        for j in range(i):
            if linked(sets[i], sets[j]):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_components(docs).collect()} == dict(enumerate(root))


def test_whole_texts_are_worked_on_in_small_pieces():
    spec, texts = bpe.read_spec(), pa.array([f"word{i} of a made-up text" for i in range(1200)])
    encode = lambda tokenizer, piece: pa.array([len(tokenizer.encode(t)) for t in piece.to_pylist()])
    pieces = list(bpe._task(spec, encode, iter([texts])))
    assert [len(p) for p in pieces] == [500, 500, 200]
    assert not bpe._tokenizer(spec).words and not bpe._tokenizer(spec).words.older  # nothing stays after the task
    index = decontamination.SeedIndex([1], ["one two three four five six seven"])
    batch = pa.RecordBatch.from_arrays([pa.array(range(1200)), texts], ["doc_id", "text"])
    kept = list(decontamination._clean([batch], 1, index, 0.5))
    assert [k.num_rows for k in kept] == [500, 500, 200] and pa.Table.from_batches(kept).equals(pa.Table.from_batches([batch]))
