"""Each text operator against a brute-force version, a round trip or held-out accuracy, on built rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracksmith.llm import token_archive
from tracksmith.llm.decontaminate import with_benchmark_matches
from tracksmith.llm.fertility import quality_rules
from tracksmith.llm.lexicon import Lexicon, compile_lexicon, decode_ids, encode_with_lexicon
from tracksmith.llm.licences import LICENCE_TEXTS, find_licences
from tracksmith.llm.ngram_join import ngram_jaccard_groups
from tracksmith.llm.passages import _common_shingles, _words, common_entries, repeated_passages
from tracksmith.llm.pseudonyms import permuted_digits, pseudonymise
from tracksmith.llm.storage import stored
from tracksmith.llm.token_archive import code_lengths, read_token_archive, write_token_archive
from tracksmith.llm.toxicity import fit, swap_terms, train_toxicity, with_toxicity
from tracksmith.llm.warc_archive import read_archive, write_archive
from tracksmith.session import fresh_dir

VOCABULARY = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "r", "l") for c in ("a", "e", "io", "u")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts() -> list:
    return [None, "", " \n\t ", "one", "İstanbul ΣΑΣ ﬁ 漢字 😀", "<|endoftext|> x", "it's 12½\r\n\x0b y", prose(5, 30_000), prose(6, 80), prose(6, 80)]


def test_groups_equal_brute_force(spark):
    texts = odd_texts()
    for k in range(30):  # copies of one text with ever more changed words, so that some miss the threshold
        words = prose(1, 120).split()
        for at in random.Random(k).sample(range(120), k // 4):
            words[at] = f"new{k}x{at}"
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_jaccard_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_sets_of_very_different_sizes_are_linked_below_one_half(spark):
    """Texts that hold all of a short one and much more, some at the threshold of 0.4 and some not."""
    base, texts = prose(1, 104), [prose(1, 104)]
    texts += [f"{base} {' '.join(f'n{k}x{i}' for i in range(length))}" for k, length in enumerate((140, 148, 149, 152, 160))]
    shared = {i: 100 / (100 + len(t.split()) - 104) for i, t in enumerate(texts)}
    got = {r["doc_id"]: r["component_id"] for r in ngram_jaccard_groups(documents(spark, texts), threshold=0.4).collect()}
    assert got == {i: 0 if shared[i] >= 0.4 else i for i in shared}


def test_groups_of_an_empty_table(spark):
    assert ngram_jaccard_groups(documents(spark, ["x"]).limit(0)).count() == 0


def test_code_lengths_are_a_full_code_within_the_limit():
    lengths = code_lengths(np.array([2**k for k in range(30)]), 16)
    assert lengths.max() == 16 and sum(2.0 ** -int(x) for x in lengths) == 1.0
    assert code_lengths(np.array([1, 1, 2, 4]), 16).tolist() == [3, 3, 2, 1]


def test_token_archive_gives_back_the_ids(spark):
    from tokenizers import Tokenizer

    texts, path = odd_texts(), fresh_dir(spark, "test")
    write_token_archive(documents(spark, texts), tokenizer("byte_bpe_50k.json"), path)
    known, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    for row in read_token_archive(spark, path).orderBy("start").collect():
        want = [*known.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, want)
        start += len(want)
    empty = fresh_dir(spark, "test")
    write_token_archive(documents(spark, ["x"]).limit(0), tokenizer("byte_bpe_50k.json"), empty)
    assert read_token_archive(spark, empty).count() == 0


def test_starts_run_on_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_BYTES", 200)
    path = fresh_dir(spark, "test")
    write_token_archive(documents(spark, [prose(i, 40) for i in range(300)]), tokenizer("byte_bpe_50k.json"), path)
    assert spark.read.parquet(f"{path}/blocks").where("block > 1").count() > 0
    rows = read_token_archive(spark, path).orderBy("start").collect()
    sizes = [len(row["ids"]) // 4 for row in rows]
    assert [row["doc_id"] for row in rows] == list(range(300))
    assert [row["start"] for row in rows] == [sum(sizes[:i]) for i in range(300)]


def test_byte_level_ids_equal_the_library():
    """Random characters of many scripts, white space of all kinds, contractions and names of special tokens."""
    from tokenizers import Tokenizer

    file, draw = tokenizer("byte_bpe_50k.json"), random.Random(8)
    signs = [" ", "  ", "\n", "\t\r\n", "\u3000", "\x85", "\x1c", "'s", "'LL", "12", "½", "٣", "é", "e\u0301", "漢", "😀", "ß", "ab", "The", "<|endoftext|>", "<|", "_"]
    texts = [t or "" for t in odd_texts()] + ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(3000)]
    texts += [" " * 100_000, "a" * 100_000 + " " * 50_000 + "b"]
    with open(file, encoding="utf-8") as f:
        encode = token_archive.byte_level_encoder(f.read())
    known = Tokenizer.from_file(file)
    assert encode(texts) == [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]


def test_archived_ids_need_no_lists():
    """Ids reach the archive as packed integers, also those of texts with the name of a special token."""
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = [t or "" for t in odd_texts()] + ["one <|endoftext|> two", "  spaces \n\n and lines"]
    lists = token_archive.byte_level_encoder(definition)(texts)
    assert token_archive.packed_encoder(definition)(texts) == [np.array(ids, "<u4").tobytes() for ids in lists]


def test_lexicon_finds_its_words_only():
    entries = {w: [i, i + 1][: 1 + i % 2] for i, w in enumerate([*VOCABULARY, "k", "kana", "é"])}
    lexicon = Lexicon(compile_lexicon(entries))
    words = [*entries, "", "ka", "kanab", "zz", "x" * 99]
    ids, first = lexicon.table
    got = [ids[first[r] : first[r + 1]].tolist() if r >= 0 else None for r in lexicon.ranks(words)]
    assert got == [entries.get(w) for w in words]


def test_lexicon_encodes_as_the_library(spark):
    from tokenizers import Tokenizer

    texts, file = odd_texts(), tokenizer("word_bpe_49k.json")
    known = Tokenizer.from_file(file)
    for row in decode_ids(encode_with_lexicon(documents(spark, texts), file), file).collect():
        want = known.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["decoded"] == known.decode(want, skip_special_tokens=False)


def test_repeated_passages_are_found_where_they_are(spark):
    shared = prose(70, 60)
    texts = [f"{prose(71, 90)} {shared} {prose(72, 40)}", f"{prose(73, 10)} {shared}", prose(74, 400), None, ""]
    got = {r["doc_id"]: (r["start_word"], r["end_word"], r["like_doc"]) for r in repeated_passages(documents(spark, texts)).collect()}
    assert got == {0: (90, 150, 1), 1: (10, 70, 0)}


def passages(spark, texts):
    found = repeated_passages(documents(spark, texts)).collect()
    return {(r["doc_id"], r["start_word"], r["end_word"]) for r in found}


def unlike(seed: int, n: int) -> str:
    """Words that no other text has."""
    return " ".join(f"w{seed}x{i}" for i in range(n))


def edited(text: str, places, mark: str) -> str:
    words = text.split()
    for at in places:
        words[at] = f"{mark}{at}"
    return " ".join(words)


@pytest.mark.parametrize("apart", [12, 17])
def test_passages_are_found_beside_a_looser_version(spark, apart):
    texts, want = [], set()
    for k, n in enumerate((60, 100, 150) * 5):
        shared = unlike(k, n)
        doc = f"{unlike(100 + k, 80)} {shared} {unlike(200 + k, 80)}"
        texts += [edited(doc, range(k % apart, n + 160, apart), f"e{k}x"), doc, f"{unlike(300 + k, 30)} {shared}"]
        want |= {(3 * k + 1, 80, 80 + n), (3 * k + 2, 30, 30 + n)}
    found = passages(spark, texts)
    assert all(any(d == doc and a <= start and end <= b for d, a, b in found) for doc, start, end in want)


def test_passages_with_edits_in_their_middle(spark):
    texts = []
    for k, places in enumerate((range(38, 43), (36, 40), (36, 41))):
        texts += [unlike(k, 80), edited(unlike(k, 80), places, f"e{k}x")]
    assert passages(spark, texts) == {(i, 0, 80) for i in range(6)}


def test_no_passage_at_the_threshold_is_missed(spark):
    texts = []
    for k in range(300):  # one changed word in 50 to 55, or two in 50 with 36 of 46 shingles left
        n = 50 + k % 6
        texts += [unlike(k, n), edited(unlike(k, n), (5 + k % 40,) if k % 3 else (8 + k % 10, 30), f"e{k}x")]
    assert {d for d, *_ in passages(spark, texts)} == set(range(600))


def test_every_occurrence_of_a_passage_is_reported(spark):
    notice = unlike(0, 60)
    texts = [" ".join(f"{unlike(10 + k, 70)} {notice}" for k in range(5)), f"{unlike(1, 20)} {notice}"]
    assert passages(spark, texts) == {(0, 70 + 130 * k, 130 + 130 * k) for k in range(5)} | {(1, 20, 80)}


def test_common_shingles_are_counted_in_all_texts(spark):
    texts = [None, ""] + [f"{unlike(k, 30)} {unlike(1000, 20) if k < 97 else unlike(2000, 20)}" for k in range(97 + 96)]
    docs = documents(spark, texts).select("doc_id", "text").repartition(5)
    common = _common_shingles(docs.mapInArrow(_words, "doc long, words binary"))
    assert np.unpackbits(np.frombuffer(common, np.uint8)).sum() == 16  # of the notice in 97 texts, not of that in 96


def test_common_shingles_stay_common_in_a_fuller_table():
    table = np.full(4096, 100)
    table[[7, 9]] = 250, 190
    assert np.flatnonzero(common_entries(table)).tolist() == [7]


def test_stored_tables_leave_no_shuffled_rows(spark):
    def shuffled() -> int:
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return sum(blocks.apply(i).isShuffle() for i in range(blocks.size()))

    before = shuffled()
    kept = [stored(spark, spark.range(1000).repartition(7, "id"), "numbers") for _ in range(3)]
    until = time.monotonic() + 20
    while shuffled() > before and time.monotonic() < until:  # files are removed in the background
        time.sleep(0.1)
    assert shuffled() <= before and [k.count() for k in kept] == [1000] * 3


def test_passage_joins_collect_no_side_for_a_broadcast(spark, monkeypatch, capsys):
    def shown(spark, df, *args):
        df.explain()
        return stored(spark, df, *args)

    monkeypatch.setattr("tracksmith.llm.passages.stored", shown)
    assert repeated_passages(documents(spark, [f"{unlike(k, 20)} {unlike(50, 60)}" for k in range(5)])).count() == 5
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    texts = ["a 4111 1111 1111 1111, b 4111-1111-1111-1111", "c 4111111111111112 d 1999-02-30", "1999-02-28 and 10.0.0.1.", None, "plain text 12"]
    got = [r["text"] for r in pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    cards = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", got[0])
    digits = [re.sub(r"\D", "", c) for c in cards]
    assert digits[0] == digits[1] != "4111111111111111"
    assert sum(int(d) if i % 2 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[0])) % 10 == 0
    assert got[1] == texts[1] and got[3] is None and got[4] == texts[4]
    assert re.fullmatch(r"\d{4}-\d\d-\d\d and \d+\.\d+\.\d+\.\d+\.", got[2]) and got[2] != texts[2]
    moved = spark.range(1000).select(permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "test").alias("x"))
    assert moved.distinct().count() == 1000


def test_pseudonyms_in_comma_separated_text(spark):
    # Made-up personal data.
    texts = ["Doe,4111111111111111,1980-02-03,123-45-6789,10.0.0.1,5", "1980-02-03T10:20:30Z", "(415) 555-0123 or 020 7946 0958", "+1 415 555 0123"]
    got = [r["text"] for r in pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    old, new = texts[0].split(","), got[0].split(",")
    assert [a == b for a, b in zip(old, new, strict=True)] == [True, False, False, False, False, True]
    assert got[1] == f"{new[2]}T10:20:30Z"
    assert re.fullmatch(r"\(\d{3}\) \d{3}-\d{4} or 0\d\d \d{4} \d{4}", got[2]) and "555-0123" not in got[2] and "7946" not in got[2]
    assert re.sub(r"\D", "", got[2].split(" or ")[0]) == re.sub(r"\D", "", got[3])[1:]


def test_pseudonyms_of_other_formats(spark):
    # Made-up personal data and keys; the account number is the usual example of its country.
    values = ["josé.garcia@example.com", "müller@example.org", "12/03/1980", "31.12.1999", "12/31/1999", "GB82 WEST 1234 5698 7654 32",
              "GB82WEST12345698765432", "2001:db8:0:0:8:800:200c:417a", "fe80:1:2:3::9", "sk_test_" + "aB3" * 8, "AKIA" + "Q7" * 8]
    kept = ["GB83 WEST 1234 5698 7654 32", "45/45/1999", "10:20:30", "a:b", "std::vector"]
    rows = [f"x {v}, y" for v in [*values, *kept]] + [f"({a}) {b}-{c}" for a, b, c in ((200 + i, 999 - i, 1000 + i) for i in range(60))]
    got = [r["text"] for r in pseudonymise(documents(spark, rows), "key").orderBy("doc_id").collect()]
    new = [t[2:-3] for t in got[: len(values)]]
    shape = [re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "1", v)) for v in values]
    assert all(a != b for a, b in zip(values, new, strict=True)) and got[len(values) : len(values) + len(kept)] == rows[len(values) : len(values) + len(kept)]
    assert [re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "1", v)) for v in new] == shape
    assert "jos" not in new[0] and "é" not in new[0] and "ü" not in new[1] and new[0].endswith("@example.com")
    assert new[5].replace(" ", "") == new[6] and int("".join(str(int(c, 36)) for c in new[6][4:] + new[6][:4])) % 97 == 1
    assert new[9].startswith("sk_test_") and new[10].startswith("AKIA")
    phones = got[len(values) + len(kept) :]
    assert all(re.fullmatch(r"\([2-9]\d\d\) [2-9]\d\d-\d{4}", p) for p in phones) and len(set(phones)) == 60


def test_licences_over_several_lines(spark):
    texts = [textwrap.fill(" ".join(text.split()), 70, initial_indent=" * ", subsequent_indent=" * ") for text in LICENCE_TEXTS.values()]
    found = {(r["doc_id"], r["licence"]) for r in find_licences(documents(spark, texts)).collect()}
    assert set(enumerate(LICENCE_TEXTS)) <= found


def test_licences(spark):
    texts = ["Some text.\nRELEASED under the MIT license\nmore", "a licence of sorts. License", None, "", "All rights reserved."]
    got = {(r["doc_id"], r["licence"]) for r in find_licences(documents(spark, texts)).collect()}
    assert got == {(0, "MIT"), (4, "All rights reserved")}


def test_identity_terms_lose_their_weight():
    abuse, plain, term, other = 1, 2, 3, 4
    rows = [[abuse, term]] * 40 + [[abuse]] * 5 + [[plain]] * 60 + [[plain, term]] * 5
    toxic = np.array([True] * 45 + [False] * 65)
    rows = [np.array(x, np.uint32) for x in rows]
    swapped = [np.where(x == term, other, x).astype(np.uint32) for x in rows]
    weight = {f: dict(zip(*fit(toxic, rows, swapped, f)[:2], strict=True)) for f in (0.0, 10.0)}
    assert weight[10.0][term] < 0.3 * weight[0.0][term] and weight[10.0][abuse] > 1
    assert swap_terms("Women and men", (("women", "men"),)) == "men and women"


def test_toxicity_on_held_out_texts(spark):
    texts = [prose(i, 60) + (" awfulword" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r["doc_id"]: r["toxicity"] for r in with_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200, 400)) and max(scores[400], scores[401]) < 0.7
    nothing = train_toxicity(docs, labels.limit(0))
    assert with_toxicity(docs, nothing).select("toxicity").distinct().count() == 1


def test_archive_gives_back_every_record(spark):
    long = "é" * 600
    pages = [(1, "u", long), (2, "u", long), (3, None, None), (4, "u", "x"), (5, "u", "x"), (-7, "v", long + "y"), (-9, "v", long + "y")]
    path = fresh_dir(spark, "test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in read_archive(spark, path).collect()}
    for page, _, html in pages:
        body = (html or "").encode()
        assert bytes(got[page]["payload"]) == body and got[page]["payload_digest"] == hashlib.sha1(body).hexdigest()
    assert [(got[i]["record_type"], got[i]["refers_to"]) for i in range(1, 6)] == [("revisit", 2)] + [("response", None)] * 4
    assert [(got[i]["record_type"], got[i]["refers_to"]) for i in (-9, -7)] == [("revisit", -7), ("response", None)]
    required = ("WARC-Type: ", "WARC-Record-ID: <", "WARC-Date: 2", "Content-Length: ")
    assert all(f"\r\n{name}" in row["header"] for row in got.values() for name in required)


@pytest.mark.parametrize("edits", [0, 4, 60])
def test_benchmark_passages_with_edits(spark, edits):
    passage = prose(90, 40)
    letters, draw = list(passage), random.Random(3)
    for at in draw.sample(range(len(letters)), edits):
        letters[at] = "z"
    texts = [f"{prose(91, 50)} {''.join(letters).upper()}! {prose(92, 50)}", prose(93, 500), None, ""]
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id long, text string")
    got = {r["doc_id"]: [m["item_id"] for m in r["benchmark_matches"]] for r in with_benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert got == {0: [7] if edits < 60 else [], 1: [], 2: [], 3: []}


def test_quality_counts(spark):
    line = "one two three four five six seven eight nine"
    texts = [f"{line}\n{line}\n#*", None, prose(4, 100)]
    got = {r["doc_id"]: r for r in quality_rules(documents(spark, texts), tokenizer("piece_bpe_32k.model")).collect()}
    assert [got[0][c] for c in ("n_words", "n_symbols", "n_dup_lines", "n_repeat_words")] == [19, 2, 1, 18]
    assert got[0]["base_failed"] and got[1]["n_words"] == 0 and not got[1]["kept"] and got[2]["kept"]


def test_much_junk_does_not_widen_the_quality_band(spark):
    draw = random.Random(3)
    words = "the of and to in is was for on with people water house time year work little school country under".split()
    good = [" ".join(draw.choices(words, k=100)) for _ in range(100)]
    # Made-up encoded text.
    junk = [" ".join("".join(draw.choices("QXZJKVWqxzjkvw0123456789+/", k=6)) for _ in range(100)) for _ in range(50)]
    long = " ".join(f"the of {w}" for w in draw.choices(["and", "to"], k=3000))
    rows = quality_rules(documents(spark, [*good, *junk, long]), tokenizer("piece_bpe_32k.model"), max_repeat_percent=100)
    kept = {r["doc_id"] for r in rows.where("kept").collect()}
    assert kept == set(range(100))
