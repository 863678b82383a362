"""Web archives, word runs and token alignment against plain versions."""

import hashlib
import json
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from canvass.llm import token_links, warc, word_runs
from canvass.llm.vocabulary import default_model_file
from canvass.session import work_dir

LONG = "word " * 60_000


# -- web archives --------------------------------------------------------------------

PAGES = [(5, "http://a.example/x", "<p>" + "é" * 60), (3, "http://b.example/\r\nWARC-Type: revisit", "<p>" + "é" * 60),
         (4, None, "<p>" + "é" * 60), (1, "u", "short"), (2, "u", "short"), (6, "u", None), (7, "u", ""),
         (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 10), (8, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 10), (9, "u", LONG)]


@pytest.fixture(scope="module")
def archive(spark):
    folder = work_dir(spark, "test-pages")
    # `copies` clashes with a name used inside.
    pages = spark.createDataFrame([(*p, None) for p in PAGES], "page_id bigint, url string, html string, copies string")
    warc.store_pages(pages, folder)
    return folder


def test_pages_come_back_whole(spark, archive):
    fields = warc.header_fields(F.col("head"))
    rows = warc.read_records(spark, archive).select("*", *(v.alias(n) for n, v in fields.items())).collect()
    got = sorted((r["record_id"], r["payload"].decode(), r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows)
    first = {5: 3, 4: 3}
    want = sorted((i, h or "", hashlib.sha256((h or "").encode()).hexdigest(),
                   "revisit" if i in first else "response", first.get(i)) for i, _, h in PAGES)
    assert got == want
    assert spark.read.parquet(f"{archive}/payloads").count() == len({h or "" for _, _, h in PAGES})


def test_warc_files_hold_the_same_records(spark, archive):
    records, files = warc.read_records(spark, archive), work_dir(spark, "test-warc")
    warc.write_warc(records, files)
    read = warc.read_warc(spark, files)
    got = Counter((bytes(r["head"]), bytes(r["payload"])) for r in read.collect())
    assert got == Counter((bytes(r["head"]), b"" if b"WARC-Type: revisit\r\nWARC-Record-ID" in r["head"] else bytes(r["payload"]))
                          for r in records.collect())
    again = work_dir(spark, "test-pages")
    warc.store_records(read, again)  # headers of foreign records stay as they are
    assert Counter((bytes(r["head"]), bytes(r["payload"])) for r in warc.read_records(spark, again).collect()) == got


def test_damaged_payloads_are_noticed(spark, archive):
    bad = work_dir(spark, "test-pages")
    spark.read.parquet(f"{archive}/heads").write.parquet(f"{bad}/heads")
    spark.read.parquet(f"{archive}/payloads").withColumn("payload", F.lit(b"changed")).write.parquet(f"{bad}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_records(spark, bad).select("payload_digest").collect()


def test_no_pages(spark):
    folder = work_dir(spark, "test-pages")
    warc.store_pages(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert warc.read_records(spark, folder).count() == 0


# -- word runs -----------------------------------------------------------------------------

def plain_runs(words, min_length, min_exponent):
    found = []
    for p in range(1, len(words) // min_exponent + 1):
        same = [a == b for a, b in zip(words, words[p:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + p
                shorter = any(all(words[x] == words[x + q] for x in range(start, start + length - q)) for q in range(1, p))
                if length >= max(min_length, min_exponent * p) and not shorter:
                    found.append((start, length, p))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(draw):
    """Made-up words, many of them in repeated groups."""
    letters = "abcdef"[:draw.randint(1, 6)]
    words = []
    for _ in range(draw.randint(0, 8)):
        words += draw.choices(letters, k=draw.randint(1, 5)) * draw.choice([1, 1, 3, 4, 6])
    return words


@pytest.mark.parametrize("limits", [(6, 4), (6, 3), (9, 5)])
def test_runs_equal_brute_force(spark, limits):
    draw = random.Random(4)
    texts = [" \t".join(repetitive(draw)) for _ in range(400)] + [None, "", " \n", LONG, "a a a a " * 3]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    rows = word_runs.with_runs(docs, *limits).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r["doc_id"]] or "").encode().split()
        want = [(0, 60_000, 1)] if r["text"] == LONG else plain_runs(words, *limits)
        assert [tuple(x) for x in r["runs"]] == want
        dropped = {i for start, length, p in want for i in range(start + p, start + length)}
        assert r["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8), (2, "a b"), (3, None)], "doc_id int, text string")
    got = {r["doc_id"]: r for r in word_runs.run_digests(docs).collect()}
    assert tuple(got[1])[:6] == (1, 2, 9, 8, 1, 8000)
    assert got[1]["runs_sha256"] == hashlib.sha256(b"1,8,2\n9,8,1\n").hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"x a b c").hexdigest()
    assert tuple(got[2])[:6] == (2, 0, None, None, None, None)
    assert got[3]["runs_sha256"] == got[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


# -- token alignment --------------------------------------------------------------------------

def both_tokenizers():
    """Ids and bytes of the tokens of a text, from the libraries that belong to the files."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    first, second = Tokenizer.from_file(file), SentencePieceProcessor(model_file=default_model_file())
    first.encode_special_tokens = True
    letters = token_links.byte_letters()
    with open(file, encoding="utf-8") as f:
        entries = {i: bytes(letters[c] for c in t) for t, i in json.load(f)["model"]["vocab"].items() if i != 50256}

    def spell(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(text):
        a = [(i, entries[i]) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, spell(i)) for i in second.encode(text)] if text else []
        exact = b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + (text or "").encode()
        return (a, b) if exact else ([], [])

    return tokens


def plain_alignment(texts):
    tokens, aligned, counts = both_tokenizers(), [], Counter()
    for text in texts:
        a, b = tokens(text)
        ends = [list(accumulate(len(t) for _, t in side)) for side in (a, b)]
        links = [(i, j) for (i, x), e in zip(a, ends[0]) for (j, y), f in zip(b, ends[1]) if e - len(x) < f and f - len(y) < e]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for (i, _), e in zip(side, es) if start < e <= end)
                                   for side, es in zip((a, b), ends)))
            start = end
        aligned.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
        counts.update(links)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    return [(a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for a, b, g, links, digest in aligned]


@pytest.mark.parametrize("common_pairs", [token_links.COMMON_PAIRS, 40, 0])
def test_alignment_equals_brute_force(spark, common_pairs):
    draw = random.Random(6)
    parts = ["the", "ing", " ", "  ", "\n", "ß", "12", "梦想", "\U0001F600", "'s", "<|endoftext|>", "</s>", "<0x41>", "house", "x" * 30]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 15))) for _ in range(120)]
    texts += texts[:30] + [texts[0]] * 40 + [None, "", " ", "a▁b", "word " * 300]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, copies string")
    pairs, measured = token_links.align_vocabularies(docs, common_pairs=common_pairs)
    got = [tuple(r)[1:] for r in measured.orderBy("doc_id").collect()]
    assert got == plain_alignment(texts)
    assert pairs.agg(F.sum("links")).first()[0] == sum(r[3] for r in got)


def test_no_documents_to_align(spark):
    pairs, measured = token_links.align_vocabularies(spark.createDataFrame([], "doc_id bigint, text string"))
    assert pairs.count() == measured.count() == 0
