"""Phrases, aligned tokens and packed sequences, against plain versions of the same rules."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from buildrisk.llm import collocations, packing, queries, token_alignment
from buildrisk.llm.tokenizers import tokenizer_file
from buildrisk.llm.word_tokens import BYTE_LETTERS

ODD = [None, "", " ", "  two  blanks ", "one", "a\n\n b \r\n\tc", "▁x ▁", "<s> <|endoftext|> </s>", "日本語 テスト　です",
       "x  y   z \u0085", "É ﬁ ½ 🙂🙂 İ", "it's WE'LL 's 'S.'t ''s", "H\u0331 h\u0331 E\u0301e\u0301x ΟΣ ß1ª2", "12a3.4'5 a-'b'-c”,“ x\x1cy",
       "<|ENDOFTEXT|>a<|endoftext|>b <|startoftext|", "x" * 3000, "Long text, it goes on. " * 900]


@pytest.fixture
def odd_documents(spark, tmp_path):
    """Made-up odd texts, two of them twice, with a column that has the name of a result."""
    rows = [(k if k else None, t, "xx", "extra") for k, t in enumerate([*ODD, ODD[9], ODD[9]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def phrases_by_hand(rows, least=10, top=2000):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(
                    tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= f[q]}
        found = []
        for p in candidates.keys() - within:
            score, k = min((10 ** 6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, left, right, total, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shares, part", [(10_000, 8_000_000), (5, 300)])
def test_phrases_equal_plain_counts(spark, monkeypatch, shares, part):
    """Also with prefixes over several slices, and with texts cut into parts."""
    monkeypatch.setattr(collocations, "_SHARES", shares)
    monkeypatch.setattr(collocations, "_PART", part)
    random = np.random.default_rng(1)
    words = np.array(["the", "The", "of", "new york", "city", "é", "É", " ", "a, b", "x.\ty", "z!\n", "it", "is"])
    rows = [(" ".join(words[random.integers(0, 13, 40) // random.integers(1, 4)]), lang)
            for lang in ("en", "de", None, "") for _ in range(30)]
    rows += [(None, "en"), ("", "en"), ("once", "fr"), *[("New York City", "fr")] * 12, *[("new york", "fr")] * 3]
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), top=25)
    assert sorted(map(tuple, got.collect())) == phrases_by_hand(rows, top=25)
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.sql("select 9000000000000001L a, 9000000000000003L l, 9000000000000007L r")
    expected = 10 ** 6 * 9000000000000001 ** 2 // (9000000000000003 * 9000000000000007)
    assert row.select(collocations._score("a", "l", "r")).first()[0] == expected


def groups_by_hand(text, byte_tokenizer, pieces):
    """Lists of tokens between common ends, from the definition."""
    names = {k: t for t, k in byte_tokenizer.get_vocab().items()}
    a = byte_tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    bytes_a = [bytes(BYTE_LETTERS[ord(c)] for c in names[k]) for k in a]
    bytes_b = [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
               else pieces.id_to_piece(k).replace("▁", " ").encode() for k in b]
    if {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
        return [], [], []
    ends_a, ends_b = (np.cumsum([len(t) for t in x]).tolist() for x in (bytes_a, bytes_b))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append((a[i:ends_a.index(end) + 1], b[j:ends_b.index(end) + 1]))
        i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
    return a, b, groups


def test_aligned_tokens_equal_their_definition(spark, odd_documents):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    byte_tokenizer = Tokenizer.from_file(files[0])
    byte_tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files[1])
    docs = spark.read.parquet(f"{odd_documents}/documents.parquet").select("doc_id", "text").collect()
    found = [groups_by_hand(r.text, byte_tokenizer, pieces) if r.text else ([], [], []) for r in docs]
    counts = Counter((a[-1], b[-1]) for _, _, groups in found for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = Counter()
    for row, (a, b, groups) in zip(docs, found):
        n = [(counts[x[-1], y[-1]], most[y[-1]]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected[row.doc_id, len(a), len(b), text, len(groups), sum(c == m for c, m in n), sum(c for c, _ in n)] += 1
    aligned = token_alignment.align(spark.read.parquet(f"{odd_documents}/documents.parquet"), *files)
    got = token_alignment.with_counts(aligned, token_alignment.pair_counts(aligned))
    assert Counter(map(tuple, got.drop("pairs", "times").collect())) == expected
    digests = {r.doc_id: r for r in queries.documents_aligned(spark, odd_documents).collect()}
    assert digests[1].groups_sha256 == "" and digests[1].n_links == 0 and len(digests[4].groups_sha256) == 64


def test_packed_documents_are_whole_and_fill_sequences(spark, odd_documents):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = spark.read.parquet(f"{odd_documents}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter()
    for row in docs:
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start:start + 2048], "<u4")
            expected[row.doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    got = queries.packed_documents(spark, odd_documents).toPandas()
    rows = got[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object)
    assert Counter((None if d != d else d, *rest) for d, *rest in rows.itertuples(index=False)) == expected
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= 2048
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("copies", [1, 40])
def test_plan_places_every_document_and_wastes_little(copies):
    random = np.random.default_rng(copies)
    size = 200
    histogram = np.bincount(np.clip(random.lognormal(3.5, 1, 3000).astype(int), 1, size), minlength=size + 1) * copies
    places = packing.plan(histogram)
    rows = []
    for k, (length, first, sequence, together, offset) in enumerate(places.tolist()):
        last = places[k + 1, 1] if k + 1 < len(places) and places[k + 1, 0] == length else histogram[length]
        rows += [(sequence + n // together, offset + n % together * length, length) for n in range(last - first)]
    assert Counter(n for _, _, n in rows) == Counter({n: c for n, c in enumerate(histogram.tolist()) if c})
    rows.sort()
    for (s, o, n), (t, p, _) in zip(rows, rows[1:]):
        assert p == (o + n if s == t else 0) and o + n <= size
    total = sum(n for _, _, n in rows)
    assert rows[-1][0] + 1 == len({s for s, _, _ in rows}) <= 1.005 * total / size + 1
