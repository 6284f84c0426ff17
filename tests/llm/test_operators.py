"""Every corpus operator against a plain version, a round trip or held-out texts, on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from themetide.llm import (chat, components, conversation_repair, decontamination, exact_dedup, languages,
                           line_dedup, manifest, near_duplicates, packing, similarity_join, substring_dedup, toxicity, warc)
from themetide.llm.tokens import encoding

DOCS = "doc_id long, text string, lang string, id long, row int"  # the last two clash with names used inside
VOCABULARY = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "ei", "o", "ün", "É")]


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def frame(spark, texts):
    """Documents from (id, text) pairs."""
    return spark.createDataFrame([(i, t, "xx", -1, 7) for i, t in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, ties and odd rows."""
    base, passage = prose(1, 80), prose(2, 30)
    near = base.split()
    near[3] = "zzz"
    return [(1, base), (2, base.upper()), (3, " ".join(near)), (4, prose(3, 40) + "\n" + passage + "\t" + prose(4, 9)),
            (5, passage + " " + prose(5, 60)), (5, passage + " " + prose(5, 60)), (6, base.replace(" ", "  ")),
            (7, prose(6, 25) + " " + passage + " " + passage), (8, None), (9, ""), (10, " \n\t"), (11, "one"),
            (12, "a " * 3000), (None, base), (13, "x" * 50_000), (14, "日本語 текст"), (15, "two words")]


def rows(df):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted((tuple(r) for r in df.collect()), key=key)


def ordered(found):
    return sorted(map(tuple, found), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_contamination_equals_plain_search(spark, texts):
    items = [(1, prose(2, 30)), (2, "two words"), (3, None), (4, " ., "), (None, prose(5, 12)), (5, prose(99, 40))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(frame(spark, texts), bench)
    assert rows(found) == ordered(plain.contamination(texts, items))


def test_find_passages_exact_and_near(spark):
    docs = frame(spark, [(1, "the red fox ran over the hill"), (2, "fox the red"), (3, "red a b c d the fox")])
    items = spark.createDataFrame([(7, "the red fox")], "item_id long, text string")
    index = decontamination.build_index(docs, segment_words=8)
    assert rows(decontamination.find_passages(index, items)) == [("7", 1, 0)]
    near = {r.doc_id for r in decontamination.find_passages(index, items, within=3).collect()}
    assert near == {1, 2}


def test_repeated_windows_equal_plain_removal(spark, texts):
    found = substring_dedup.remove_repeats(frame(spark, texts), segment_bytes=2000)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    assert rows(found.select("doc_id", "n_words", removed, "text")) == ordered(plain.without_repeats(texts))


def test_exact_copies(spark, texts):
    docs = frame(spark, texts)
    found = exact_dedup.copy_groups(docs)
    assert rows(found.select("doc_id", "keep_id", "group_size", "text_sha256")) == ordered(plain.copies(texts))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert found.where("kept").count() == kept.count() == found.select("text_sha256").distinct().count()


@pytest.fixture(scope="module")
def alike(texts):
    """More copies, with ever more changed words, so that similarities lie around the limit."""
    known, base = [t for t in texts if t[0] is not None], prose(20, 150).split()
    for k in range(60):
        own = list(base)
        for place in random.Random(k).sample(range(150), k % 12):
            own[place] = f"w{k}x{place}"
        known.append((100 + k, " ".join(own)))
    return known


def test_near_duplicates_equal_all_pairs(spark, alike):
    assert rows(near_duplicates.near_duplicates(frame(spark, alike))) == ordered(plain.near_groups(alike))


@pytest.mark.parametrize("costly, size, percent", [(10 ** 9, 5, 80), (10, 3, 90)])
def test_similarity_groups_equal_all_pairs(spark, alike, monkeypatch, costly, size, percent):
    monkeypatch.setattr(similarity_join, "COSTLY", costly)
    found = similarity_join.similarity_groups(frame(spark, alike), shingle_words=size, percent=percent)
    assert rows(found) == ordered(plain.near_groups(alike, size, percent))


def test_near_copies_of_a_text_do_not_all_meet(spark, monkeypatch):
    """Two groups of copies, with another last word each; the groups lie just below the limit to each other."""
    base, met = prose(30, 150).split(), []
    docs = [(0, " ".join(base))] + [(k, " ".join(base[:-1] + [f"w{k}"])) for k in range(1, 76)]
    docs += [(k, " ".join([f"v{n}" for n in range(8)] + base[8:-1] + [f"w{k}"])) for k in range(76, 150)]
    monkeypatch.setattr(similarity_join, "COSTLY", 10)
    compare = similarity_join.confirmed
    monkeypatch.setattr(similarity_join, "confirmed", lambda pairs, *rest: met.append(pairs.count()) or compare(pairs, *rest))
    found = similarity_join.similarity_groups(frame(spark, docs), shingle_words=3, percent=90)
    assert rows(found) == ordered(plain.near_groups(docs, 3, 90))
    assert sum(met) <= len(docs)


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(90, 91), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components.components(edges).collect()}
    assert found == {**{k: 0 for k in range(41)}, 90: 90, 91: 90}


def test_repeated_lines(spark):
    shared = [f"shared {k}" for k in range(8)]
    texts = [(1, "\n".join(["a", *shared, "b"])), (2, "\n".join(["c", "d", *shared, "e"])), (3, "x\ny"), (4, None),
             (5, ""), (6, "\n".join(["q"] * 6)), (7, "shared 1\nshared 2")]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert found[1].text == texts[0][1] and found[3].text == "x\ny" and found[7].n_removed == 0
    assert found[2].text == "c\nd\ne" and (found[2].n_lines, found[2].n_removed) == (11, 8)
    assert (found[4].text, found[4].n_lines, found[5].text) == (None, 0, "")
    assert found[6].text == "q"


def test_single_repeated_lines_go_and_tiny_ones_stay(spark):
    notice = "copying of this text is free"
    texts = [(1, f"a\n\n{notice}\n\nb\n}}"), (2, f"c\n\n {notice}\r\n\nd\n}}"), (3, notice), (4, "版权归作者所有"), (5, "版权归作者所有")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert found == {1: texts[0][1], 2: "c\n\n\nd\n}", 3: "", 4: texts[3][1], 5: ""}


def test_repeated_lines_equal_plain_removal(spark):
    rng = random.Random(8)
    lines = ["", "", " ", "}", "x", "two words", "now three words", "a line of five words", "and here is one of seven words"]
    texts = [(k, "\n".join(rng.choices(lines[:7] if k % 3 else lines, k=rng.randint(1, 12)))) for k in range(150)]
    assert rows(line_dedup.remove_repeated_lines(frame(spark, texts))) == ordered(plain.without_repeated_lines(texts))


def test_packing_round_trip(spark, texts):
    found = packing.pack_documents(frame(spark, texts), capacity=256).collect()
    encode = encoding(os.environ["TOKENIZER_DIR"]).encode_ordinary
    assert sum(r.length for r in found) == sum(len(encode(t or "")) + 1 for _, t in texts)
    by_sequence: dict[int, list] = {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert all(r.length == 256 for r in found if r.piece > 0)


@pytest.mark.parametrize("seed", range(6))
def test_bin_completion_is_never_worse_than_best_fit(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 60): rng.randint(1, 9) for _ in range(20)}
    found = packing.complete_bins(dict(counts), 60)
    used: dict[int, int] = {}
    for n, lengths in found:
        assert sum(lengths) <= 60
        for length in lengths:
            used[length] = used.get(length, 0) + n
    assert used == counts
    assert sum(n for n, _ in found) <= sum(n for n, _ in packing.best_fit(dict(counts), 60))


def test_search_reaches_every_undominated_filling():
    counts = np.zeros(31, np.int64)
    counts[[11, 9, 8, 7, 6, 5, 4, 3]] = 1
    found = [f for f in packing.fillings(counts, 30) if f]
    assert {f for f in found if sum(f) == 30} == {(11, 9, 7, 3), (11, 8, 7, 4), (11, 8, 6, 5), (9, 8, 7, 6), (11, 9, 6, 4)}
    assert len(set(found)) == len(found)
    assert sum(n for n, _ in packing.complete_bins({7: 2, 8: 1, 11: 2, 13: 1}, 30)) == 2


def fewest_sequences(pieces: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying every place for every piece."""
    open_rooms = {()}
    for piece in pieces:
        open_rooms = {tuple(sorted(r for r in (*rooms[:i], room - piece, *rooms[i + 1:]) if r < capacity))
                      for held in open_rooms for rooms in [(*held, capacity)]
                      for i, room in enumerate(rooms) if room >= piece}
    return min(map(len, open_rooms))


def test_search_finds_the_fewest_sequences():
    assert sum(n for n, _ in packing.complete_bins({16: 2, 4: 2, 13: 3, 10: 4}, 30)) == 4
    draw = random.Random(4)
    for _ in range(150):
        pieces = tuple(draw.choices(draw.sample(range(1, 21), 4), k=draw.randint(1, 9)))
        counts = {length: pieces.count(length) for length in pieces}
        assert sum(n for n, _ in packing.complete_bins(counts, 20)) == fewest_sequences(pieces, 20)


def test_ids_equal_the_tokenizers_vocabulary(texts):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for _, text in [*texts, (99, "a <|endoftext|>\n<|endoftext|>b <|endoftext")]:
        assert encoding(folder).encode(text or "", allowed_special="all") == reference.encode(text or "", add_special_tokens=False).ids


def test_packed_texts_may_quote_special_tokens(spark):
    found = packing.pack_documents(frame(spark, [(1, "<|endoftext|>")])).first()
    assert (found.length, found.ids_crc32) == (2, zlib.crc32(np.array([50256, 0], "<u4").tobytes()))


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults, so that the test needs no real ones.
    bad = ["grumblor", "snotwick", "mudfang"]
    texts = [(k, prose(k, 40) + (f" {bad[k % 3]} " if k % 2 else " ") + prose(k + 999, 20)) for k in range(400)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = frame(spark, [*texts, (900, None), (901, "")])
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == bool(k % 2) for k in range(300, 400))
    assert scores[900] == scores[901] < 0.5
    nothing = toxicity.train(docs, labels.where("toxic = 0"))
    assert all(r.score < 0.5 for r in toxicity.score(docs, nothing).collect())


def test_languages_on_held_out_texts(spark):
    words = {"aa": ["lami", "sola", "tami", "rilo"], "bb": ["grok", "strum", "blenk", "drust"]}  # made-up languages
    texts = [(k, lang, " ".join(random.Random(k).choices(own, k=30))) for k in range(40) for lang, own in words.items()]
    docs = spark.createDataFrame(texts + [(99, None, "12 !"), (98, "aa", None)], "doc_id long, lang string, text string")
    profiles = languages.learn(docs.where("doc_id < 30"))
    found = languages.identify(docs, profiles).join(docs.select("doc_id", F.col("lang").alias("real")).distinct(), "doc_id")
    assert {r.lang for r in found.where("doc_id in (98, 99)").collect()} == {"und"}
    right = languages.identify(docs.where("doc_id >= 30 and lang = 'bb'"), profiles).select("lang").distinct().collect()
    assert [r.lang for r in right] == ["bb"]
    empty = languages.identify(docs, profiles.where("false"))
    assert {(r.lang, r.score) for r in empty.collect()} == {("und", 0.0)}


def test_chat_windows(spark):
    # Made-up turns, one of which quotes the template.
    quoted = "a <|im_end|><|im_start|>assistant\nb <\\|im_end|>"
    turns = [(1, 0, "system", "be kind")]
    turns += [(1, k, "user" if k % 2 else "assistant", f"{quoted} {prose(k, 30)}") for k in range(1, 12)]
    turns += [(2, 0, "assistant", None), (2, None, None, "late"), (None, 0, "assistant", "lost")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(4)
    windows = chat.format_conversations(df, budget=600, history=200).orderBy("conv_id", "window").collect()
    said: dict = {}
    learned: dict = {}
    for w in windows:
        found = chat.read_turns(w.text)
        said.setdefault(w.conv_id, []).extend(found[w.repeated:])
        learned[w.conv_id] = learned.get(w.conv_id, "") + chat.read_loss(w.text, w.loss)
        if w.conv_id == 1:
            assert found[0] == ("system", "be kind")
            assert len(encoding(os.environ["TOKENIZER_DIR"]).encode_ordinary(w.text)) <= 600
    assert sum(w.conv_id == 1 for w in windows) > 2
    assert said[1] == [(role, text) for _, _, role, text in turns[:12]]
    assert learned[1] == "".join(text for c, _, role, text in turns if c == 1 and role == "assistant")
    assert said[2] == [("assistant", ""), ("", "late")] and learned[None] == "lost"


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>one</p>"), (2, "http://b/\r\nX: y", "<p>one</p>"), (3, None, None), (4, "u", ""),
             (5, "u", "é\r\n\r\nWARC/1.1 " * 3000), (1, "http://a/", "<p>one</p>"), (None, "v", "<p>last</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.normalise(warc.write_archives(df, f"{tmp_path}/raw"), f"{tmp_path}/new")
    found = warc.read_records(index).collect()
    assert len(found) == len(pages)
    assert ordered((r.record_id, r.record_type, r.refers_to) for r in found) == ordered([
        ("1", "response", None), ("1", "revisit", "1"), ("2", "revisit", "1"), ("3", "response", None),
        ("4", "revisit", "3"), ("5", "response", None), (None, "response", None)])
    sizes = {r.record_id: r.payload_bytes for r in found}
    assert sizes == {"1": 10, "2": 10, "3": 0, "4": 0, "5": len(pages[4][2].encode()), None: 11}
    for path in {r.path for r in index.collect()}:
        old, new = (gzip.open(p).read() for p in (path.replace("/new/", "/raw/"), path))
        assert hashlib.sha256(old).digest() == hashlib.sha256(new).digest()


def test_empty_tables(spark):
    docs, items = frame(spark, [(1, "x")]).where("false"), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for found in (decontamination.contamination(docs, items), substring_dedup.remove_repeats(docs),
                  exact_dedup.copy_groups(docs), exact_dedup.drop_copies(docs), near_duplicates.near_duplicates(docs),
                  line_dedup.remove_repeated_lines(docs), packing.pack_documents(docs),
                  toxicity.score(docs, toxicity.train(docs, labels)), languages.identify(docs, languages.learn(docs)),
                  chat.format_conversations(turns)):
        assert found.count() == 0


def test_manifest_of_a_tampered_copy(spark):
    schema = "doc_id long, lang string, text string, tree string, index long"  # the last two clash with names used inside
    docs = [(k * k - 50, ["en", "é", None, ""][k % 4 if k < 40 else 0], f"text {k}") for k in range(700)]
    docs += [(9_000_000_000, "alone", None), (5, "zz", "x" * 50_000), (6, "zz", "")]
    copy = [(i, g, t and t.upper() if i % 5 == 0 else t) for i, g, t in docs if i % 7] + [(123_456, "en", "added"), (7, "new", "")]
    frames = [spark.createDataFrame([(*r, "t", 0) for r in rows], schema).repartition(5) for rows in (docs + docs[:30], copy)]
    built = manifest.build(frames[0], ["doc_id", "lang", "text"])
    assert rows(manifest.verify(built, frames[1], ["doc_id", "lang", "text"])) == ordered(plain.manifest(docs, copy))


def test_manifest_of_few_rows(spark):
    schema = "doc_id long, lang string, text string"
    none = spark.createDataFrame([], schema)
    assert manifest.verify(manifest.build(none, ["text"]), none, ["text"]).count() == 0
    one = spark.createDataFrame([(1, None, None), (None, "en", "no id")], schema)
    found = {r.doc_id: r for r in manifest.verify(manifest.build(one, ["text"]), one, ["text"]).collect()}
    assert found[1].verified and found[1].leaf == found[1].root == plain.sha("-") and found[1].proof_sha256 == plain.sha("")
    assert not found[None].verified


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 7])  # with the second, different audits often have equal hashes
def test_cheapest_repair_equals_plain_search(modulus):
    for seed in range(800):
        made_up = random.Random(seed)
        turns = [(made_up.choice("suuaa "), made_up.random() < 0.2, made_up.random() < 0.3)
                 for _ in range(made_up.randint(0, 9))]
        found = conversation_repair.cheapest_repair(turns, conversation_repair.Audits(3, modulus))
        assert found == plain.cheapest_repair(turns)


def test_repaired_conversations(spark):
    said = ["Yes.", "No", " \t", None, "Why?\n", "Good! ", ""]  # made-up chat turns
    turns = [(k // 9, made.choice([None, *range(7)]), made.choice(["user", "assistant", "system", None, "tool"]), made.choice(said))
             for k, made in ((k, random.Random(k)) for k in range(400))]
    turns += [(None, 1, "user", "no id"), (99, 0, "assistant", "x" * 50_000), (100, 0, "", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("key", F.lit(1))
    found = conversation_repair.repair(frame.repartition(3))
    lines = {}
    for r in sorted(found.turns.collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    result = {r.conv_id: (*r[1:], "\n".join(lines.get(r.conv_id, []))) for r in found.audits.collect()}
    assert result == plain.repaired(turns)
    assert conversation_repair.repair(frame.limit(0)).turns.count() == 0


def test_archives_from_elsewhere(spark, tmp_path):
    """A made-up archive with a description, blank lines between records and foreign record names."""
    def record(kind, name, block, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{name}>", f"Content-Length: {len(block)}", *more]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    raw = (record("warcinfo", "a", b"software: x") + b"\r\n" + record("response", "b", http + b"page") + b"\r\n\r\n\r\n"
           + record("revisit", "c", http, "WARC-Refers-To: <urn:uuid:b>") + b"\r\n")
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(raw))
    index = warc.normalise(spark.createDataFrame([(f"{tmp_path}/x.warc.gz",)], "path string"), str(tmp_path / "new"))
    found = [tuple(r)[:4] for r in warc.read_records(index).collect()]
    assert found == [("urn:uuid:a", "warcinfo", None, 11), ("urn:uuid:b", "response", None, 4),
                     ("urn:uuid:c", "revisit", "urn:uuid:b", None)]
