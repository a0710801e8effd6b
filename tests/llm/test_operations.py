"""Every corpus operation on small rows that the tests make up, odd ones included."""

import hashlib
import itertools
import os
import random
import re
import string
import time
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentlens.llm import (
    bpe,
    conversations,
    decontamination,
    exact_copies,
    jobs,
    near_copies,
    personal_data,
    quality,
    repeated_lines,
    repeated_passages,
    toxicity,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [None, "", " \n ", "word", "x" * 50_000, "Two words\n\n\n\nTwo words", "\x1c \x00 é́ 😀"]


def prose(seed, n):
    """Made-up words."""
    rnd = random.Random(seed)
    return [f"{rnd.choice(string.ascii_lowercase)}{rnd.randrange(3000)}" for _ in range(n)]


def by_id(df, column="doc_id"):
    return {r[column]: r for r in df.collect()}


# exact copies


def test_exact_copies_match_a_plain_grouping(documents):
    texts = [*ODD, *ODD, "ÀB", "àB", "Word", *("text %d" % (i % 40) for i in range(100))]
    expected = {}
    for i, t in enumerate(texts):
        expected.setdefault((t or "").translate(LOWER), []).append(i)
    for limit in (1024, exact_copies.MAX_FILTER_BYTES):  # a filter too small for the table changes nothing
        found = by_id(exact_copies.mark_copies(documents(texts), max_filter_bytes=limit))
        for text, ids in expected.items():
            for i in ids:
                row = found[i]
                assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), i == max(ids))
                assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_exact_copies_leaves_one_row_of_each(documents):
    docs = documents(["A", "a", "b", "b", None], ids=[1, 2, 3, 3, None], row="r", hash="h", maybe="m")
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (2, "a"), (3, "b")]


# near copies


def plain_groups(texts, words, percent=80):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 3000, 700])
def test_near_copies_match_a_comparison_of_all_pairs(documents, block):
    rnd = random.Random(5)
    texts = list(ODD)
    for family in range(12):
        base = prose(family, 120)
        for changes in (0, 0, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rnd.randrange(len(copy))] = "new%d" % rnd.randrange(10**6)
            texts.append(" ".join(copy))
    found = by_id(near_copies.near_copy_groups(documents(texts), shingle_words=4, block_shingles=block))
    expected = plain_groups(texts, 4)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_dropping_near_copies_keeps_rows_without_id(documents):
    text = " ".join(prose(1, 60))
    docs = documents([text, text + " more", text, "other words"], ids=[4, 2, None, 7], key="k", maybe="m")
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "7", "None"]


def test_superminhash_agrees_as_often_as_sets_overlap():
    both = np.sort(np.random.default_rng(0).integers(0, 2**63, 900, dtype=np.uint64))
    sets, bounds = np.concatenate((both[:700], both[200:])), np.array([0, 700, 1400])
    a, b = near_copies.signatures(sets, bounds)
    assert abs((a == b).mean() - 500 / 900) < 0.1


# benchmark passages


def test_repeated_rows_each_keep_a_row(spark, tmp_path):
    item = " ".join(prose(1, 12))
    rows = [(1, item), (1, item), (2, "x"), (2, "x"), (2, "x"), (3, None), (3, ""), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, item), (2, "short one")], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    found = jobs.benchmark_hits(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.contaminated) for r in found) == [(0, False), (1, True), (1, True)] + [(2, False)] * 3 + [(3, False)] * 2


@pytest.mark.parametrize("part", [decontamination.PART_WINDOWS, 3])
def test_benchmark_hits_match_a_plain_search(documents, part):
    item, short = prose(1, 14), ["tiny", "Item"]
    items = {0: " ".join(item), 1: " ".join(short), 2: None, 3: "", 4: " ".join(item[:11])}
    texts = [*ODD, " ".join(prose(2, 30) + item + prose(3, 5)), "a TINY, item! b", " ".join(item[:9]), " ".join(item[1:11]).upper()]
    benchmark = documents(list(items.values())).withColumnRenamed("doc_id", "item_id")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").translate(LOWER))
    found = by_id(decontamination.find_hits(documents(texts), benchmark, part_windows=part), "id")
    for i, text in enumerate(texts):
        words, hits, names = split(text), set(), set()
        for name, content in items.items():
            w = split(content)
            n = min(10, len(w))
            for a, b in itertools.product(range(len(w) - n + 1) if w else (), range(len(words) - n + 1)):
                if w[a : a + n] == words[b : b + n]:
                    hits.update(range(b, b + n))
                    names.add(str(name))
        assert (found[i].n_words, sorted(found[i].hits), found[i]["items"]) == (len(words), sorted(hits), sorted(names))


def test_benchmark_passages_are_cut_or_their_documents_dropped(documents):
    item = " ".join(prose(1, 12))
    docs = documents([f"Before, {item}. After!", "clean", None], row="r", items="i")
    benchmark = documents([item]).withColumnRenamed("doc_id", "item_id")
    assert {r.doc_id for r in decontamination.drop_documents(docs, benchmark).collect()} == {1, 2}
    cut = by_id(decontamination.cut_passages(docs, benchmark))
    assert [cut[i].text for i in range(3)] == ["Before. After!", "clean", None]


# tokens


def test_every_character_is_encoded_as_by_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.Encoder(open(path).read())
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"x{c}x !{c}" for c in characters[i : i + 500]) for i in range(0, len(characters), 500)]
    different = [t for t, e in zip(texts, library.encode_batch(texts, add_special_tokens=False)) if np.frombuffer(own.encode(t), "<u4").tolist() != e.ids]
    assert different == []


def test_tokens_equal_those_of_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD, "The <|endoftext|> it's ΟΔΟΣ 12", " ".join(prose(3, 300)), "abcdefg" * 3000]
    for i, row in by_id(bpe.tokenize(documents(texts), path)).items():
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    with open(path, "rb") as file:
        definition = file.read()
    ids = bpe.Encoder(definition).encode("Größe über 😀")
    readable = bpe.Decoder(definition, readable=True)
    assert "".join(readable.feed(ids[i : i + 4]) for i in range(0, len(ids), 4)).split() == ["größe", "über", "😀"]


# models


def test_quality_model_separates_held_out_documents(spark, documents):
    texts = [" ".join(prose(i, 60)).replace("1", "") + "." if i % 3 else "BUY!! $$$ NOW!! " * 20 for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 120)] + [(500, None)], "doc_id long, quality int")
    docs = documents([*texts, *ODD])
    model = quality.fit(docs, labels)
    found = by_id(quality.score(docs, model))
    assert len(found) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in found.values())
    assert all((found[i].score >= 0.5) == (i % 3 > 0) for i in range(120, 240))
    assert {r.doc_id for r in quality.drop_rejected(docs, model).collect()} == {i for i, r in found.items() if r.score >= 0.5}


def test_line_probabilities_match_all_labelings():
    rnd = np.random.default_rng(1)
    for n in (1, 2, 5, 8):
        odds, links = rnd.normal(size=n) * 3, rnd.normal(size=(2, 2))
        total, good = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=n):
            weight = np.exp(odds @ np.array(labels) + sum(links[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(quality.Chains(np.array([n])).marginals(odds, links)[0], good / total)
        assert np.allclose(quality.long_chain(odds, links), good / total)


def test_quality_of_a_text_with_very_many_short_lines():
    rnd = np.random.default_rng(2)
    model = quality.LineModel(rnd.normal(size=3 * quality.FEATURES) / 3, rnd.normal(size=(2, 2)))
    text = "\n".join(rnd.choice(["ab", "C1", "$$", "", "é."], 60_000))
    features, _ = quality.describe(text, most=10**9)
    odds, lengths = model.line_odds(text)
    assert np.allclose(odds, features @ model.weights) and len(lengths) == len(features)
    expected, _ = quality.Chains(np.array([len(odds)])).marginals(odds, model.links)
    tracemalloc.start()
    scores, lines = model.judge([text, "short", None])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(lines[0], expected) and len(lines[1]) == len(lines[2]) == 1 and ((scores > 0) & (scores < 1)).all()
    assert peak < 400 * len(text)


def test_toxicity_model_knows_changed_insults(spark, documents):
    # "grumblefop" and "snorkwit" stand for insults.
    bad = ["grumblefop", "snorkwit"]
    rnd = random.Random(2)
    words = ["".join(rnd.choices(string.ascii_lowercase, k=rnd.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rnd.choices(words, k=40) + [bad[i % 8 == 0]] * (i % 4 == 0)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    texts += ["you g.r.u.m.b.l.e.f.o.p", "s n o r k w i t", "grummblefop", *ODD]
    found = by_id(toxicity.score(documents(texts), toxicity.fit(documents(texts), labels)))
    assert all((found[i].score >= 0.3) == (i % 4 == 0) for i in range(200, 300))
    assert all(found[i].score >= 0.3 for i in (300, 301, 302))
    assert all(found[i].score < 0.3 for i in range(303, 303 + len(ODD)))


def test_toxicity_model_learns_insults_that_harmless_documents_quote():
    # "grumblefop" stands for an insult.
    rnd = random.Random(3)
    words = ["".join(rnd.choices(string.ascii_lowercase, k=rnd.randint(2, 9))) for _ in range(400)]
    labels = np.arange(200) % 4 == 0
    found = [{*rnd.choices(words, k=40), *["grumblefop"] * int(toxic or i == 1)} for i, toxic in enumerate(labels)]
    model = toxicity.fit_strings(found, labels)
    insult, harmless = model.probability(model.judge(["grumblefop"])), model.probability(model.judge(words))
    assert insult[0] >= 0.3 and (harmless < 0.3).all()


def test_personal_data_patterns_and_repeated_numbers(documents):
    # Made-up contact data.
    texts = ["Call +1 (385) 555-1563. Again: 385-555-1563", "a.b@c.example, 10.0.0.256 or 10.0.0.25", "4173893178530722 4173893178530723", *ODD]
    docs = documents(texts)
    found = by_id(personal_data.find_personal_data(docs, personal_data.fit(docs)))
    assert found[0].base == "phone:5:22" and found[0].spans == "phone:5:22,phone:31:43"
    assert found[1].base == "email:0:13,ip:29:38"
    assert [found[i].base for i in range(3, len(texts))] == [""] * len(ODD)
    assert personal_data.pattern_spans("4173893178530722")[0] == [(2, 0, 16)]


def test_numbers_in_groups_are_known_from_their_other_mentions(documents):
    # Made-up phone numbers.
    text = "Call +49 30 1234 5678 now. Later: 030 1234 5678, or 12 of 30"
    docs = documents([text, "Order 1234 of 5678"])
    found = by_id(personal_data.find_personal_data(docs, personal_data.fit(docs)))
    assert found[0].spans == "phone:5:21,phone:34:47" and found[1].spans == ""


def test_every_repeat_of_a_number_is_found_in_a_long_document(documents):
    # A made-up phone number.
    docs = documents(["Call +1 385 555 1563. " + "Again: 385-555-1563 or later. " * 60])
    found = by_id(personal_data.find_personal_data(docs, personal_data.fit(documents(["Call +1 385 555 1563, room 12"]))))
    assert found[0].spans.count("phone") == 61


# repeated text


def test_repeated_lines_go_from_later_documents_only(documents):
    block = "one\ntwo\nthree\nfour"
    docs = documents([f"a\n{block}\nb", f"{block}\nrest", "one\ntwo", None, "\n\n\n\n\n"], row="r", cut="c", lines="l")
    found = by_id(repeated_lines.remove_repeated_lines(docs))
    assert [found[i].text for i in range(5)] == [f"a\n{block}\nb", "rest", "one\ntwo", None, "\n\n\n\n\n"]
    assert found[1].cut == "c"


def test_repeated_lines_match_a_plain_search(documents):
    rnd = random.Random(2)
    texts = ["\n".join(rnd.choice(["a", "b", "", " "]) for _ in range(rnd.randrange(1, 14))) for _ in range(30)] + ["a\nb\na\nb\na\nend"]
    for group in ([texts[-1]], texts):
        first, expected = {}, []
        for i, text in enumerate(group):
            lines, cut = text.split("\n"), set()
            for k in range(len(lines) - 2):
                window = tuple(lines[k : k + 3])
                doc, place = first.setdefault(window, (i, k))
                if "".join(window).strip(" ") and (doc != i or place + 3 <= k):
                    cut.update(range(k, k + 3))
            expected.append("\n".join(l for k, l in enumerate(lines) if k not in cut))
        found = by_id(repeated_lines.remove_repeated_lines(documents(group)))
        assert [found[i].text for i in range(len(group))] == expected


def test_texts_of_very_many_lines(documents):
    text = "\n".join(f"line {i}" for i in range(80_000))
    begun = time.monotonic()
    found = by_id(repeated_lines.remove_repeated_lines(documents([text, text + "\nown end"])))
    assert (found[0].text, found[1].text) == (text, "own end")
    assert time.monotonic() - begun < 30


def test_small_filters_lose_no_repeated_line(documents):
    lines = [" ".join(prose(i, 15)) for i in range(400)]
    shared = [" ".join(prose(1000 + i, 60)) for i in range(300)]  # runs that differ around equal anchors
    texts = [*lines, *(f"own {i}\n{line}" for i, line in enumerate(lines)), *(f"{a} {b}" for a, b in zip(shared, shared[1:]))]
    found = repeated_passages.repeated_passages(documents(texts), max_filter_bytes=1024).collect()
    assert {(r.doc_id, r.first_id) for r in found if r.doc_id < 800} == {(i + 400, i) for i in range(400)}


def test_texts_that_share_an_id_keep_their_own_passages(documents):
    passage = " ".join(prose(3, 50))
    texts = [passage, f"one {passage}", f"two or three {passage} more", f"four {passage}", f"five and {passage}"]
    found = repeated_passages.repeated_passages(documents(texts, ids=[0, 7, 7, 8, 8])).collect()
    assert sorted((r.doc_id, r.start) for r in found) == [(7, 4), (7, 13), (8, 5), (8, 9)]


def test_repeated_passages_keep_their_first_place(documents):
    passage = "The start of it " + " ".join(prose(9, 45)) + ". And its end."
    texts = [f"Intro here. {passage} Outro.", f"other words {passage} More.", *ODD, "Intro here."]
    found = repeated_passages.repeated_passages(documents(texts)).collect()
    assert [(r.doc_id, r.first_id) for r in found] == [(1, 0)]
    assert texts[1][found[0].start : found[0].end].strip() == passage
    assert repeated_passages.cut_passages(texts[1], [(found[0].start, found[0].end)]) == "other words More."


def test_repeated_passages_may_start_and_end_inside_a_sentence(documents):
    passage, signs = " ".join(prose(4, 50)), "".join(chr(0x4E00 + i * 7) for i in range(60))
    texts = [f"before {passage} after", f"Other start {passage} other end", f"一{signs}丁", f"七{signs}丈", " ".join(prose(5, 45) * 3)]
    found = by_id(repeated_passages.repeated_passages(documents(texts)))
    assert {i: (r.first_id, texts[i][r.start : r.end].strip()) for i, r in found.items()} == {
        1: (0, passage), 3: (2, signs), 4: (4, " ".join(prose(5, 45) * 2)),
    }


def test_short_repeated_lines_go_if_they_are_complete(documents):
    footer = " ".join(prose(6, 20))
    texts = [f"One text\n{footer}\nmore", f"{footer}\nOther text", f"Inside a line {footer} it stays", footer]
    found = repeated_passages.repeated_passages(documents(texts)).collect()
    assert sorted((r.doc_id, r.first_id, texts[r.doc_id][r.start : r.end].strip()) for r in found) == [(1, 0, footer), (3, 0, footer)]


def test_repeated_passages_match_a_comparison_of_all_runs(documents):
    rnd, least = random.Random(8), 6
    pieces = [[rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 25))] for _ in range(12)]
    texts = [" ".join(w for _ in range(rnd.randint(1, 6)) for w in rnd.choice(pieces) + [rnd.choice("xyz")]) for _ in range(60)]
    first, expected = {}, {}
    for i, text in enumerate(texts):
        split = text.split()
        for k in range(len(split) - least + 1):
            doc, place = first.setdefault(tuple(split[k : k + least]), (i, k))
            if doc != i or place + least <= k:
                expected.setdefault(i, set()).update(range(k, k + least))
    found = {}
    for r in repeated_passages.repeated_passages(documents(texts), least_words=least).collect():
        found.setdefault(r.doc_id, set()).update(range(r.start // 2, (r.end + 1) // 2))
    assert found == expected


def test_snapshots_of_longer_conversations_are_dropped(spark):
    # Made-up chat turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), (None, None)]
    log = [(conv, i, *t) for conv, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i, t in enumerate(turns[:n])]
    log += [(5, 0, "user", "hello"), (5, 1, "assistant", "hi"), (5, 1, "assistant", "hi"), (None, None, "user", "hi")]
    found = by_id(conversations.render_conversations(spark.createDataFrame(log, "conv_id long, turn int, role string, text string")), "conv_id")
    assert set(found) == {2, 5, None} and found[5].n_turns == 2
    assert found[2].text == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nbye\n<|unknown|>\n\n"


def test_missing_roles_and_texts_are_no_wildcards(spark):
    # Made-up chat turns: role without text, and text without role.
    log = spark.createDataFrame([(1, 0, None, "user"), (2, 0, "user", None)], "conv_id long, turn int, role string, text string")
    assert {r.text for r in conversations.render_conversations(log).collect()} == {"<|unknown|>\nuser\n", "<|user|>\n\n"}


def test_long_conversations_come_in_parts_and_rows_without_id_one_by_one(spark):
    # Made-up chat turns.
    log = [(1, i, "user", "word %d" % i) for i in range(20)] * 2 + [(None, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, None, None)]
    frame = spark.createDataFrame(log, "conv_id long, turn int, role string, text string")
    found = sorted(conversations.render_conversations(frame, part_chars=100).collect(), key=lambda r: (r.conv_id or 0, r.part, r.text))
    assert [(r.n_turns, r.text) for r in found[:3]] == [(1, "<|unknown|>\n\n"), (1, "<|user|>\nhi\n"), (1, "<|user|>\nhi\n")]
    assert [r.part for r in found[3:]] == list(range(len(found) - 3)) and all(len(r.text) < 130 for r in found)
    assert "".join(r.text for r in found[3:]) == "".join("<|user|>\nword %d\n" % i for i in range(20))


def test_empty_tables_give_empty_results(spark, documents, tmp_path):
    empty = documents([])
    benchmark = empty.withColumnRenamed("doc_id", "item_id")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        exact_copies.mark_copies(empty), exact_copies.drop_copies(empty), near_copies.near_copy_groups(empty),
        near_copies.drop_near_copies(empty), decontamination.find_hits(empty, benchmark), repeated_lines.remove_repeated_lines(empty),
        repeated_passages.repeated_passages(empty), quality.score(empty, quality.fit(empty, labels)),
        toxicity.score(empty, toxicity.fit(empty, labels)), personal_data.find_personal_data(empty, personal_data.fit(empty)),
        conversations.render_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
