"""Text operators against plain versions over small made-up texts."""

import itertools
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from canvass.llm import language_id, lm_scoring, mixing, ngram_join, personal_data, piece_ids, repeated_text
from canvass.llm.vocabulary import default_model_file, load_vocabulary

SCHEMA = "doc_id bigint, text string, lang string, bands string"  # `bands` clashes with a name used inside
LONG = "word " * 60_000


def frame(spark, texts, langs=None):
    return spark.createDataFrame([(i, t, (langs or {}).get(i), None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def near_copies():
    """Random texts, some copied whole and some with a few words changed."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(30, 120))) for _ in range(40)]
    for base in texts[:12]:
        for changes in (0, 1, 2, 4):
            copy = base.split()
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = "new"
            texts.append("  ".join(copy))
    return [*texts, "two words", "TWO words", "", "", None, " \n", LONG, LONG + "end"]


def test_ngram_join_equals_brute_force(spark, near_copies):
    def ngrams(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = [ngrams(t) for t in near_copies]
    links = [{j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    reach = list(range(len(sets)))
    for _ in sets:
        reach = [min([reach[i], *(reach[j] for j in links[i])]) for i in range(len(sets))]
    got = {r["doc_id"]: r for r in ngram_join.ngram_jaccard_join(frame(spark, near_copies)).collect()}
    assert [got[i]["n_links"] for i in range(len(sets))] == list(map(len, links))
    assert [got[i]["class_id"] for i in range(len(sets))] == reach
    kept = ngram_join.keep_one_of_each(frame(spark, near_copies))
    assert kept.columns == ["doc_id", "text", "lang", "bands"] and kept.count() == len(set(reach))


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999, 160)
    assert bands * rows <= 160 and 1 - (1 - 0.8**rows)**bands >= 0.999


def test_repeated_text_keeps_the_first(spark):
    passage = "The same long passage stands in many texts."
    texts = [f"One. {passage} Two!", f"the SAME long passage, stands in many texts\n{passage}", "Short. Short.", None, ""]
    rows = repeated_text.repeated_units(frame(spark, texts)).orderBy("start").collect()
    assert [(r["doc_id"], texts[1][r["start"]:r["end"]].strip(), r["first_doc_id"]) for r in rows] == [
        (1, "the SAME long passage, stands in many texts", 0), (1, passage, 0)]
    clean = {r["doc_id"]: r for r in repeated_text.remove_repeated_text(frame(spark, texts)).collect()}
    assert clean[0]["text"] == texts[0] and clean[2]["text"] == texts[2] and clean[3]["text"] is None
    assert clean[1]["text"] == "\n" and [tuple(p) for p in clean[1]["pieces"]] == [(43, 44)]


def test_repeated_passages_are_found_wherever_they_begin(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(4000)]
    cut, short = words[:60], words[100:160]
    texts = [
        " ".join(words[200:250] + cut + words[250:300]),  # no sentence ends inside
        ". ".join(short) + ".",  # sentences of one word
        " ".join(words[300:320] + cut + words[320:400]).upper(),
        f"{' '.join(words[400:420])} {'! '.join(short)} {' '.join(words[420:450])}",
        " ".join(words[500:600] + words[500:600])]
    rows = repeated_text.repeated_units(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r["doc_id"], re.findall(r"\w+", texts[r["doc_id"]][r["start"]:r["end"]].lower()), r["first_doc_id"])
            for r in rows] == [(2, cut, 0), (3, short, 1), (4, words[500:600], 4)]


def test_texts_are_cut_up_once_for_each_kind_of_repeat(spark):
    docs = frame(spark, ["The same long passage stands in many texts."])
    for find, passes in [(repeated_text.repeated_sentences, 1), (repeated_text.repeated_runs, 2)]:
        # Runs take one more pass, over the surroundings of equal marks only.
        plan = find(docs)._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"MapInArrow run\(", plan)) == passes, plan


def test_piece_ids_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=default_model_file())
    draw, pieces = random.Random(1), list(load_vocabulary().ids)
    parts = ["the", "ing", " ", "  ", "\n", "ß", "12", "梦", "\U0001F600", "\x00", "_", "²", "###", "<s>"]
    texts = ["".join(draw.choice(parts if draw.random() < .6 else pieces).replace("▁", " ") for _ in range(20))
             for _ in range(500)] + ["", None, "a" * 5000, LONG]
    for r in piece_ids.encode_and_decode(frame(spark, texts)).collect():
        text = texts[r["doc_id"]]
        assert r["decoded"] == text and r["ids"] == (None if text is None else library.encode(text))
    encoded = piece_ids.encode_documents(frame(spark, texts))
    assert encoded.columns == ["doc_id", "text", "lang", "bands", "ids"]
    assert piece_ids.decode_documents(encoded).where("text = '' OR text IS NULL").count() == 2


def test_short_units_are_encoded_together(monkeypatch):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=default_model_file())
    alone, pieces = [], piece_ids.Encoder.pieces
    monkeypatch.setattr(piece_ids.Encoder, "pieces", lambda self, unit: alone.append(unit) or pieces(self, unit))
    draw = random.Random(6)
    words = ["".join(draw.choices("abeinrstꙮé", k=draw.randint(1, 40))) for _ in range(5000)]
    texts = [" ".join(words), *words[:500], *("=" * n for n in range(62, 67)), *(" " * n + "x" for n in range(62, 67))]
    ids, counts = piece_ids.Encoder(load_vocabulary()).encode(texts)
    ends = counts.cumsum()
    assert [ids[e - n:e].tolist() for e, n in zip(ends, counts)] == [library.encode(t) for t in texts]
    assert alone and all(len(unit) > 64 for unit in alone)


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
VALID = {"email": bool, "ip": personal_data.valid_ip, "card": personal_data.valid_card, "phone": personal_data.valid_phone}


def test_personal_data_equals_plain_patterns():
    # Made-up fragments of addresses and numbers, joined at random.
    parts = ["1", "255", "4111111111111111", ".", "@", "a", "b-", "+", "+4", " ", "-", "(", "x@y.example", "\n", "é", "²"]
    draw, anchors = random.Random(2), personal_data.anchors()
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 25)))
        want = [(k, *m.span()) for k, p in BASE.items() for m in re.finditer(p, text) if VALID[k](m[0])]
        assert [s for s in personal_data.find_spans(text, anchors) if s[0] in BASE] == want


def test_masking(spark):
    # Made-up personal data.
    texts = ["Write to ann@mail.example or +1 (555) 010-9999.", 'token = "0123456789abcdef0123"', None, "", "clean 12"]
    got = personal_data.mask_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["Write to <email> or <phone>.", 'token = "<secret>"', None, "", "clean 12"]


def test_short_passwords_and_account_numbers_are_found():
    # Made-up passwords; the account numbers are published examples.
    texts = {"password: hunter2-blue.": ["hunter2-blue"], 'PASSWORD="a b!" x': ["a b!"], "passwd=p@ss;w0rd!, ok": ["p@ss;w0rd!"],
             "DE89370400440532013000 BIC": ["DE89370400440532013000"], "password reset": [],
             "AB12 GB29 NWBK 6016 1331 9268 19 AND 20": ["GB29 NWBK 6016 1331 9268 19"], "DE89370400440532013001": []}
    anchors = personal_data.anchors()
    for text, want in texts.items():
        assert [text[s:e] for k, s, e in personal_data.find_spans(text, anchors) if k in ("secret", "iban")] == want


def test_copies_do_not_crowd_out_a_language(spark):
    rows = spark.range(60_000).select(F.lit("en").alias("lang"), F.when(F.col("id") < 400, F.concat(
        F.lit("text "), "id")).otherwise("copy").alias("text"))
    assert 50 < language_id.sample_by_language(rows, 100).where("text != 'copy'").count() < 200


def test_languages_of_held_out_texts(spark):
    draw = random.Random(4)
    words = {"en": ["the", "house", "with", "garden", "this"], "de": ["das", "haus", "und", "garten", "nicht"]}
    texts = [" ".join(draw.choices(words[("en", "de")[i % 2]], k=8)) for i in range(120)]
    model = language_id.fit_languages(frame(spark, texts[:60], {i: ("en", "de")[i % 2] for i in range(60)}))
    odd = [None, "", "123 ½ !", LONG, "x" * 30_000]
    got = {r["doc_id"]: r for r in language_id.identify_languages(frame(spark, texts[60:] + odd), model).collect()}
    assert all(got[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(60))
    assert [got[i]["lang_pred"] for i in (60, 61, 62)] == ["und"] * 3 and all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.keep_identified(frame(spark, texts[:4] + odd[:3]), model).count() == 4
    assert language_id.fit_languages(frame(spark, texts)) is None


def test_segmentations_are_summed():
    import numpy as np
    table = language_id.PieceTable.build({"▁", "a", "b", "ab", "▁a"})
    index = {p: table.index.get_loc(np.uint64(table.piece_hash(p))) for p in ("▁", "a", "b", "ab", "▁a")}
    p = np.zeros((7, 1))
    for piece, value in {"▁": .1, "a": .2, "b": .3, "ab": .25, "▁a": .15}.items():
        p[index[piece]] = value
    score = language_id.LanguageModel(["x"], table, p).score_words(["ab"])[0, 0]
    assert math.isclose(math.exp(score), .1 * .2 * .3 + .1 * .25 + .15 * .3)


def test_language_model_scores(spark):
    draw = random.Random(5)
    pairs = {w: draw.choices("klmnopqrst", k=2) for w in "abcdefghij"}
    texts = [" ".join(itertools.chain.from_iterable((w, draw.choice(pairs[w])) for w in draw.choices("abcdefghij", k=40)))
             for _ in range(200)] + ["", None, "A\tunseen\x0bWORD", LONG]
    rows = {r["doc_id"]: r for r in lm_scoring.score_texts(frame(spark, texts), F.col("doc_id") % 4 != 1).collect()}
    tokens = [[*(t or "").lower().split(), "</end>"] for t in texts]
    counts = {}
    for i, found in enumerate(tokens):
        for w in found if i % 4 != 1 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, found in enumerate(tokens):
        base = sum(math.log10((counts.get(w, 0) + .5) / (total + .5 * (len(counts) + 1))) for w in found)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9) and rows[i]["n_tokens"] == len(found)
        assert rows[i]["n_known"] == sum(w in counts for w in found) and rows[i]["train_tokens"] == total
    assert all(rows[i]["score"] > rows[i]["base_score"] + 10 for i in range(1, 200, 4))  # pairs say much more here


def test_mixing_reaches_its_targets(spark):
    draw = random.Random(6)
    words = {"good": ["clear", "useful", "fact"], "poor": ["spam", "click", "buy"], "toxic": ["vile", "awful", "bad"]}
    domains = draw.choices(list(words), [8, 3, 1], k=400)
    texts = [" ".join(draw.choices(words[d], k=draw.randint(5, 30))) for d in domains] + ["", None]
    labels = spark.createDataFrame(list(enumerate(domains))[::2], "doc_id bigint, domain string")
    rates = mixing.mix_documents(frame(spark, texts), labels, {"good": .5, "poor": .5, "toxic": 0.0}).collect()
    size = [sum(r["rate"] * r["n_tokens"] * r["posteriors"][d] for r in rates) for d in range(3)]
    whole = sum(r["n_tokens"] for r in rates)
    assert len(rates) == 402 and all(r["rate"] >= 0 for r in rates)
    assert abs(size[0] / whole - .5) < .02 and abs(size[1] / whole - .5) < .02 and size[2] / whole < .02


def test_resampling_follows_rates(spark):
    docs = frame(spark, ["x"] * 1000)
    rates = docs.select("doc_id", F.when(F.col("doc_id") < 500, 1.5).otherwise(0.0).alias("rate"))
    got = mixing.resample(docs, rates)
    assert got.columns == docs.columns and got.where("doc_id >= 500").count() == 0
    assert got.distinct().count() == 500 and 700 < got.count() < 800


def test_good_documents_are_never_lost(spark):
    draw = random.Random(7)
    words = {"good": ["clear", "useful", "fact"], "poor": ["spam", "click", "buy"], "toxic": ["vile", "awful", "bad"]}
    domains = draw.choices(list(words), [5, 4, 1], k=400)
    texts = [" ".join(draw.choices(words[d], k=draw.randint(5, 30))) for d in domains]
    labels = spark.createDataFrame(list(enumerate(domains))[::2], "doc_id bigint, domain string")
    targets = {"good": .8, "poor": .19, "toxic": .01}
    docs = frame(spark, texts)
    rates = mixing.mix_documents(docs, labels, targets, whole="good")
    rows = rates.collect()
    assert all(r["rate"] >= 1 for r, d in zip(sorted(rows, key=lambda r: r["doc_id"]), domains) if d == "good")
    size = [sum(r["rate"] * r["n_tokens"] * r["posteriors"][d] for r in rows) for d in range(3)]
    assert all(abs(s / sum(size) - t) < .01 for s, t in zip(size, targets.values()))
    kept = {r["doc_id"] for r in mixing.resample(docs, rates).collect()}
    assert kept >= {i for i, d in enumerate(domains) if d == "good"}


def test_rates_equal_a_plain_solver(spark):
    import numpy as np
    draw = np.random.default_rng(3)
    p, n = draw.dirichlet([2, 1, .5], 80), draw.integers(1, 50, 80)
    least = (p.argmax(axis=1) == 0).astype(float)
    docs = spark.createDataFrame([(int(a), b.tolist(), c) for a, b, c in zip(n, p, least.tolist())],
                                 "n_tokens bigint, posteriors array<double>, least double")
    got = mixing.fit_rates(docs, [.7, .25, .05], 2500.0).select("rate", "posteriors", "n_tokens").collect()
    reached = sum(r["rate"] * r["n_tokens"] * np.array(r["posteriors"]) for r in got)
    wanted, rate, a = 2500 * np.array([.7, .25, .05]), np.ones(80), (p * n[:, None]).T
    for _ in range(200_000):  # projected gradient with a small fixed step
        rate = np.maximum(least, rate - (a.T @ (a @ rate - wanted)) / np.linalg.norm(a, 2)**2)
    assert np.abs(reached - a @ rate).max() < 2.5  # a thousandth of all tokens
    assert all(r["rate"] >= float(np.argmax(r["posteriors"]) == 0) for r in got)


def test_documents_without_known_languages_stay(spark):
    docs = frame(spark, ["some text", "ein Text", "12 %", "", None])
    assert language_id.fit_languages(docs) is None
    assert [r["doc_id"] for r in language_id.keep_identified(docs, None).collect()] == [0, 1]


@pytest.mark.parametrize("operator", [
    ngram_join.ngram_jaccard_join, repeated_text.repeated_units, repeated_text.remove_repeated_text,
    piece_ids.encode_and_decode, personal_data.find_personal_data,
    lambda d: language_id.identify_languages(d, language_id.fit_languages(d)),
    lambda d: lm_scoring.score_texts(d, F.lit(True)),
    lambda d: mixing.mix_documents(d, d.select("doc_id", F.col("lang").alias("domain")))])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_over_odd_documents(spark, tmp_path):
    import corpus_pipeline
    texts = ["this is a plain text about a house with a garden and trees " * 3, None, "", "123", LONG] * 3
    rows = [(i, t, None if i == 2 else "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(15)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, os.fspath(tmp_path))
    assert {r["doc_id"] for r in out.collect()} == {0, 4} and out.columns == [*docs.columns, "ids"]
