"""Operators on single texts and pages: exact round trips, brute force and odd rows."""

import itertools
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from buildrisk.llm import html_text, language_id, piece_encoding, quality, secret_scan, word_arrays
from buildrisk.llm.saved import saved
from buildrisk.llm.token_counts import CountedText, token_counter
from buildrisk.llm.tokenizers import tokenizer_file

PIECES = tokenizer_file("piece_bpe_32k.model")
ODD = ["", " ", "  two  blanks ", "▁ mark ▁▁x é▁", "tab\tand\r\n\n", "日本語 😀 é", "<s> </s> <0x41>",
       "x" * 500, "one word"]


def random_text(seed: int, letters: str = "ab '’\n  trelv1 .!é", size: int = 400) -> str:
    return "".join(random.Random(seed).choices(letters, k=size))


@pytest.mark.parametrize("part", [1 << 22, 64])
def test_words_are_those_of_a_regular_expression(monkeypatch, part):
    monkeypatch.setattr(word_arrays, "PART", part)
    word_arrays._powers.cache_clear()
    texts = [None, "", "ab", "cd", *(random_text(k, "ab \n\t", k) for k in range(60))]
    words = word_arrays.Words(pa.array(texts))
    found = [(int(t), bytes(words.data[s:e]).decode())
             for t, s, e in zip(words.text, words.starts, words.ends)]
    assert found == [(k, w) for k, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert len(set(zip([w for _, w in found], words.hashes.tolist()))) == len({w for _, w in found})
    word_arrays._powers.cache_clear()


def test_long_words_stay_whole():
    long = ["aé" * 15_000, "x" * (5 << 19)]
    words = word_arrays.Words(pa.array(["word " * 207_000 + long[0] + " end", "ab", long[1], *long]))
    assert words.firsts.tolist() == [0, 207_002, 207_003, 207_004, 207_005, 207_006]
    assert words.hashes[207_000] == words.hashes[-2] and words.hashes[-3] == words.hashes[-1]
    assert bytes(words.data[words.starts[207_000]:words.ends[207_000]]).decode() == long[0]


def test_pieces_equal_the_library_and_cover_the_text():
    encoder = piece_encoding.Encoder(PIECES)
    texts = ODD + [random_text(k) for k in range(50)]
    for text, (ids, ends) in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.model.encode(text)
        assert sorted(ends.tolist()) == ends.tolist()
        assert (ends[-1] if len(ends) else 0) == len(text.encode())


def test_character_map_equals_the_library():
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nfkc").serialized_model_proto())
    library = sentencepiece.SentencePieceNormalizer(
        model_proto=model.SerializeToString(), add_dummy_prefix=False, escape_whitespaces=False,
        remove_extra_whitespaces=False)
    characters = piece_encoding.CharacterMap(model.normalizer_spec.precompiled_charsmap)
    for text in [*ODD, "ﬁ①Å 가각 ｶﾞ ½"]:
        normal, source = characters.normalise(text)
        assert normal == library.normalize(text)
        assert len(source) == len(normal.encode()) + 1 and source[-1] == len(text.encode())


def test_counts_after_edits_equal_a_new_count():
    counter, draw = token_counter(tokenizer_file("byte_bpe_50k.tiktoken")), random.Random(3)
    for k in range(150):
        text = random_text(k, size=draw.choice([0, 5, 900]))
        counted = CountedText(text, counter)
        for turn in range(5):
            start = draw.randint(0, len(text))
            end = min(len(text), start + draw.choice([0, 1, 3, 200]))
            new = random_text(1000 + turn, size=draw.choice([0, 1, 90]))
            text = text[:start] + new + text[end:]
            counted.replace(start, end, new)
            assert counted.text == text
            assert counted.count == len(counter.encoding.encode_ordinary(text))


def test_secrets():
    # Credentials made up for the test.
    text = 'x password="abcd1234" AKIA' + "Q7" * 8 + " token: short " + "0a" * 16 + " " \
        + "q8Zt2LmX9vKc4RbN7yWd" + " some-long-slug-of-words 12345678901234567890"
    found = secret_scan.find_secrets(text)
    assert [text[s:e] for k, s, e in found if k == "assign"] == ['password="abcd1234']
    assert [text[s:e] for k, s, e in found if k == "access"] == ["AKIA" + "Q7" * 8]
    assert [text[s:e] for k, s, e in found if k == "hex"] == ["0a" * 16]
    assert [text[s:e] for k, s, e in found if k == "entropy"] == ["q8Zt2LmX9vKc4RbN7yWd"]
    assert "q8Zt" not in secret_scan.redact(text, found) and secret_scan.find_secrets(None) == []


def test_minimum_cut_equals_the_cheapest_of_all_labellings():
    draw = random.Random(4)
    for _ in range(300):
        own = [draw.uniform(-3, 3) for _ in range(draw.randint(1, 7))]
        edges = [(a, b, draw.uniform(0, 2)) for a, b in itertools.combinations(range(len(own)), 2)
                 if draw.random() < 0.5]

        def cost(labels):
            return sum(max(0, -x) if y else max(0, x) for x, y in zip(own, labels)) + \
                sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(cost(x) for x in itertools.product([False, True], repeat=len(own)))
        assert cost(html_text.minimum_cut(own, edges)) == pytest.approx(best)


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
      <header class="site"><a href="/">Home</a></header><div id="cookie-notice">We use cookies.</div>
      <div class="content"><h1>A  title</h1><p>By <b>Ann</b> &amp; Bo<p>A first paragraph with many words, which is
      the content of this page.<ul><li>one<li>two</ul><form>Subscribe <input> now</form>
      <div class="comments"><p>I think this is a great article, thank you!</p></div></div>
      <aside>Read more of this.</aside><footer>&copy; 2020</footer>"""
    assert html_text.main_text(page).split("\n") == [
        "A title", "By Ann & Bo",
        "A first paragraph with many words, which is the content of this page.", "one", "two"]
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav><p") == ""


def test_word_probability_sums_all_segmentations():
    vocabulary = language_id.read_vocabulary(PIECES)
    chances = np.random.default_rng(7).random((len(vocabulary) + 2, 1))
    chances[-1] = 0
    model = language_id.LanguageModel(["en"], language_id.Pieces(vocabulary), chances)
    known = dict(zip(vocabulary, chances[:, 0]))

    def total(word: str) -> float:
        return sum(known.get(word[:n], chances[-2, 0] if n == 1 else 0) * total(word[n:])
                   for n in range(1, len(word) + 1)) if word else 1

    for word in ["a", "government", "international", "日本"]:
        letters = np.array([[ord(c) for c in word]])
        assert model.forward(model.cuts(letters))[-1, 0, 0] == pytest.approx(total("▁" + word))
    assert {"▁government", "▁international"} <= known.keys()


def test_language_of_held_out_texts(spark):
    # Sentences made up for the test.
    rows = [("the cat and the dog are in the house with this man", "en"), ("der Hund und die Katze sind im Haus", "de"),
            ("le chat et le chien sont dans la maison avec une femme", "fr")] * 5 + [(None, "en"), ("x", None)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(labelled, language_id.read_vocabulary(PIECES))
    texts = spark.createDataFrame([("The man with the dog",), ("die Frau und der Hund",), ("une maison et le chat",),
                                   (None,), ("12 !?",), ("the " * 100_000,)], "text string")
    got = [r.x for r in texts.select(language_id.identify_udf(texts, model)("text").alias("x")).collect()]
    assert [g.lang for g in got] == ["en", "de", "fr", "und", "und", "en"]
    assert all(0 <= g.score <= 1 for g in got)
    assert language_id.train(labelled.where("false"), ["a"]) is None


def test_languages_and_labels_of_many_copies_are_learned(spark, monkeypatch):
    # Sentences made up for the test.
    texts = [("der Hund und die Katze sind im Haus", "de"), ("le chat et le chien sont dans la maison", "fr")]
    copies = spark.createDataFrame(texts, "text string, lang string").crossJoin(spark.range(50_000)).drop("id")
    different = spark.range(2_000).selectExpr("concat('the cat and the dog ', id) as text", "'en' as lang")
    sizes = []
    monkeypatch.setattr(language_id, "fit", lambda sample, _: sizes.append(sample.groupby("lang").size().to_dict()))
    language_id.train(copies.union(different), [])
    assert sizes == [{"de": 1, "en": 300, "fr": 1}]
    rows = spark.range(60_000).selectExpr(
        "array_repeat(double(id % 3), 15) as features", "int(id % 3 = 0 or id % 30 = 1) as label")
    scores = quality.train(rows, sample_rows=3).scores(np.arange(3.0).repeat(15).reshape(3, 15))
    assert scores == pytest.approx([1, 0.1, 0], abs=0.05)


def test_quality_separates_held_out_texts(spark):
    good = [(k, " ".join(random_text(k * 50 + j, "etaoin", 4) for j in range(40)), 1) for k in range(80)]
    bad = [(100 + k, "BUY NOW!! " * (5 + k % 9), 0) for k in range(80)]
    docs = spark.createDataFrame([*good, *bad, (500, None, None), (501, "", None)],
                                 "doc_id long, text string, label int")
    rows = saved(quality.features(docs, ["doc_id", "label"]), "quality_test")
    model = quality.train(rows.where("doc_id % 4 <> 0"))
    got = rows.select("doc_id", "label", quality.score_udf(docs, model)("features").alias("score")).collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in got if r.label is not None)
    assert len(got) == 162 and all(0 <= r.score <= 1 for r in got)


def test_pages_with_missing_end_tags_and_telling_names():
    prose = "The river rose again on Monday, and the town had to wait for help until late in the evening."
    for page in (f"<p>{prose}<button>go</p><p>{prose}</p>", f"<p>{prose}</p><svg><path><p>{prose}</p>",
                 f"<div class='notice-period'><p>{prose}</p></div><p class='text share'>{prose}</p><div class=share>Share this</div>"):
        assert html_text.main_text(f"<body><nav>Home</nav><article>{page}</article>") == f"{prose}\n{prose}"
    assert html_text.main_text(f"<article><button>x<div>Click here</div></button><p>{prose}</p></article>") == prose


def test_letters_that_grow_in_lower_case():
    """Made-up texts of half a million characters, the second of capitals that become two characters."""
    texts = pd.Series(["a" * 499_998, "İ" * 500_000])
    for _, parts in language_id._batches(texts):
        assert sum(len(p.lower()) + 1 for p in parts) <= 1 << 20
