"""Corpus operators against brute force, on small rows made up for the tests."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stridelake.llm import byte_bpe, fingerprints, jaccard, packing, quality, secrets, substrings, token_counts
from stridelake.llm.tables import vocabulary

ODD = ["", None, " ", "  a", " a\n b \n", "x" * 3000, "it's we'll  I'M\n\n c", "😀 ñ́ \r\n\t  .", "<|endoftext|> a <s>", "\x00\x01 \x85 a",
       "a 　b", "日本語 12345 67", "▁▁a ▁ b", "a<|endoftext|>b", "▁ ", " ▁", "a ▁▁ ▁b  ▁"]
SCHEMA = "doc_id long, text string, kept string"


def make_texts(seed=3, count=60):
    """Sentences of random words, with copies, near copies and shared passages."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(count)]
    passage = " ".join(rng.choices(words, k=30))
    for i in range(0, count, 5):
        texts[i] = texts[i] + " " + passage
    for i in range(3, count, 7):
        changed = texts[i - 3].split(" ")
        changed[len(changed) // 2] = "changed"
        texts[i] = " ".join(changed)
    return [*texts, texts[4], texts[4].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts first; the extra column has a name that operators use themselves."""
    texts = ODD + make_texts()
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA).repartition(5)


def rows_of(df):
    return {row.doc_id: row for row in df.collect()}


def test_token_counts_match_the_library(docs):
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = rows_of(token_counts.count_tokens(docs, path, max_tokens=50))
    for row in docs.collect():
        n = len(library.encode(row.text or ""))
        assert got[row.doc_id][1:] == (len((row.text or "").encode()), n, n > 50)


def test_byte_bpe_round_trip(docs):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = rows_of(byte_bpe.decode(byte_bpe.encode(docs, path), path))
    for row in docs.collect():
        assert np.frombuffer(got[row.doc_id].ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert got[row.doc_id].bytes.decode() == (row.text or "")


def test_repeated_strings_are_cut_exactly(docs):
    seen, got = set(), rows_of(substrings.remove_repeats(docs))
    for row in sorted(docs.collect()):
        raw = (row.text or "").encode()
        own = {raw[p:p + 50] for p in range(len(raw) - 49)}
        gone = {q for p in range(len(raw) - 49) if raw[p:p + 50] in seen for q in range(p, p + 50)}
        seen |= own
        assert got[row.doc_id].kept == bytes(b for i, b in enumerate(raw) if i not in gone)
        assert got[row.doc_id].n_spans == sum(i - 1 not in gone for i in gone)


def test_near_duplicates_match_all_pairs(docs):
    sets, label = {}, {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = rows_of(jaccard.near_duplicates(docs))
    assert {i: (row.n_shingles, row.component_id) for i, row in got.items()} == {i: (len(sets[i]), label[i]) for i in sets}


def test_repeated_rows_are_kept_once(spark):
    one, two = "a river under the old stone bridge", "light falls on quite another page of it"
    rows = [(1, one, "x"), (1, one, "x"), (1, two, "x"), (2, one, "x"), (3, "alone", None), (None, None, "x"), (None, None, "x")]
    got = corpus_pipeline.drop_repeated_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, got)) == sorted({str(row) for row in spark.createDataFrame(rows, SCHEMA).collect()})
    copies = spark.createDataFrame([(1, one, "x"), (1, one, "x"), (2, one, "x")], SCHEMA)
    assert [tuple(row) for row in corpus_pipeline.drop_near_duplicates(spark, copies, "").collect()] == [(1, one, "x")]


def test_packed_sequences_hold_every_token_once(docs):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.cut_pieces(docs, path, end_id=1, max_tokens=64, keep_ids=True).persist()
    placed = packing.pack(pieces, max_tokens=64, rows_per_group=20).collect()
    for row in docs.collect():
        own = sorted((p for p in placed if p.doc_id == row.doc_id), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
    by_sequence = {}
    for p in placed:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_fingerprints(spark, docs):
    ranks = fingerprints.rarity(docs)
    long = ["".join(random.Random(i).choices("abcdefgh ijkl", k=4000)) for i in range(3)]
    pairs = spark.createDataFrame([(1, long[0], long[0]), (2, long[0], long[0][:2000] + long[1][:2000]), (3, long[1], long[2]),
                                   (4, None, ""), (5, "short", "")], "doc_id long, a string, b string")
    got = rows_of(fingerprints.fingerprint(pairs, ranks, {"a": "fa", "b": "fb"}, {"like": ("a", "b")}))
    assert got[1].fa == got[1].fb == got[2].fa and got[1].like == got[4].like == 1 and got[5].like == 0
    assert 0.3 < got[2].like < 0.8 and got[3].like < 0.1


def test_rarity_counts_every_window():
    """Against windows taken one by one, over texts laid end to end."""
    rng = random.Random(6)
    raw = ["".join(rng.choices("abcdefgh ", k=rng.choice([0, 10, 64, 65, 300]))).encode() for _ in range(40)]
    x, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(part) for part in raw])
    got = fingerprints.levels(x)[fingerprints.inside(0, len(x), ends)]
    windows = [part[i:i + fingerprints.WIDTH] for part in raw for i in range(len(part) - fingerprints.WIDTH + 1)]
    assert got.tolist() == [int(fingerprints.levels(np.frombuffer(window, np.uint8))[0]) for window in windows]


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choices(["the", "river", "and", "stone", "under", "light"], k=60)) for _ in range(200)]
    bad = [" ".join(rng.choices(["$$$", "!!", "BUY", "|", "###"], k=60)) for _ in range(200)]
    table = spark.createDataFrame([(i, text, int(i < 200)) for i, text in enumerate(good + bad)], "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.where(~quality.held_out()))
    scored = quality.score(table, model).join(table, "doc_id").where(quality.held_out()).collect()
    assert all((row.score >= 0.5) == (row.quality == 1) for row in scored)
    kept = quality.accept(table, model, 0.5)
    assert kept.columns == table.columns and kept.where("quality = 0").count() == 0
    nothing = quality.train(table.select("doc_id", "text"), table.limit(0))
    assert quality.score(table, nothing).where("score between 0 and 1").count() == 400


def test_secrets_are_masked_and_other_text_stays(spark):
    """All credentials here are made up."""
    def fake(i):
        return hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token = "{fake(i)}" now', "x") for i in range(60)]
    rows += [(100 + i, f"call 49622512{i:08d} or see /files/report2026section{i:04d}/index", "x") for i in range(60)]
    rows += [(300, None, "x"), (301, "", None), (302, "password=" + fake(7)[:18] + " again " + fake(7)[:18], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = rows_of(secrets.redact(table))
    assert len(got) == len(rows)
    assert all(got[i].text == 'set token = "[SECRET]" now' for i in range(60))
    assert all(got[row[0]].text == row[1] for row in rows if 100 <= row[0] < 302)
    assert got[302].text == "password=[SECRET] again [SECRET]"


def test_quality_of_long_texts_is_that_of_their_parts(spark):
    rng = random.Random(2)
    words = [["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(3000)] for letters in ("abcdefghij", "abcdefghijk")]
    def text(good, count):
        return " ".join(rng.choices(words[1 - good], k=count))
    table = spark.createDataFrame([(i, text(i % 2, 250), i % 2) for i in range(400)], "doc_id long, text string, quality int")
    model = quality.train(table, table)
    measure = quality.Dictionaries(model.good, model.bad).difference
    for good in (0, 1):
        short, long = (np.mean([measure(text(good, count)) for _ in range(20)]) for count in (250, 25_000))
        assert abs(long - short) < 0.2 * abs(short)


def test_assigned_secrets_of_any_form_are_masked(spark):
    """All credentials here are made up."""
    def fake(i):
        return hashlib.sha1(str(i).encode()).hexdigest()
    hidden = [('password = "Tr0ub4dor&3!" and Tr0ub4dor&3!', 'password = "[SECRET]" and [SECRET]'),
              ("DB_PASSWORD=hunter2, x", "DB_PASSWORD=[SECRET], x"),
              ('{"api_key": "QwErTzUiOpAsDfGhJkLy"}', '{"api_key": "[SECRET]"}'),
              (r'{\"password\": \"k9$\E(x\"}', r'{\"password\": \"[SECRET]\"}'),
              ("my-app-2024-password: 'four plain words here'", "my-app-2024-password: '[SECRET]'"),
              ('pwd = "river" by the river', 'pwd = "[SECRET]" by the river')]
    same = ['password = "" other = "x"', "password: ${DB_PASSWORD}", "token = None", "the author: Ann", "a password\nis needed"]
    rows = [(i, f'set token = "{fake(i)}" now', "x") for i in range(60)]
    rows += [(100 + i, f"call 49622512{i:08d} or see /files/report2026section{i:04d}/index", "x") for i in range(60)]
    rows += [(200 + i, text, "x") for i, text in enumerate([text for text, _ in hidden] + same)]
    got = rows_of(secrets.redact(spark.createDataFrame(rows, SCHEMA)))
    assert [got[200 + i].text for i in range(len(hidden) + len(same))] == [text for _, text in hidden] + same


def test_secrets_are_judged_at_every_place(spark):
    """All credentials here are made up."""
    def fake(i):
        return hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'😀 see /files/{fake(i)}/index.html then token = "{fake(i)}" and token = "{fake(i)}"', "x") for i in range(40)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {(row.doc_id, row.start) for row in secrets.find_secrets(table).collect() if row.value == fake(row.doc_id)}
    assert found == {(i, m.start() + 1) for i, text, _ in rows for m in re.finditer(r"(?<=\")" + fake(i), text)}
    got = rows_of(secrets.redact(table))
    assert all(fake(i) not in got[i].text and got[i].text.count("[SECRET]") >= 2 for i in range(40))


@pytest.mark.parametrize("operator", [
    substrings.remove_repeats, jaccard.near_duplicates, secrets.find_secrets,
    lambda df: token_counts.count_tokens(df, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))])
def test_empty_tables_and_missing_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    missing = spark.createDataFrame([(None, "word " * 30, None), (None, None, None), (1, "word " * 30, None), (1, "word " * 30, None)], SCHEMA)
    found = operator(missing).where(F.col("doc_id").isNull()).count()
    assert found == (0 if operator is secrets.find_secrets else 2)
