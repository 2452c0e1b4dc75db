import os
import random
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext, cloudpickle

from eventide.llm import token_store
from tests.llm.helpers import documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("n,top", [(0, 1), (1, 1), (63, 2), (1000, 50_000), (4096, 7), (999, 2**20)])
def test_planes_answer_like_the_ids(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    built = token_store.WaveletMatrix.build(ids)
    m = token_store.WaveletMatrix(built.n, built.zeros, [w.tobytes() for w in built.words])
    assert (m.decode() == ids).all()
    assert (m.access(np.arange(n)) == ids).all()
    for token in [*set(ids[:20].tolist()), top + 5, 2**21]:
        assert m.count(token) == (ids == token).sum()
        assert m.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()


def test_word_by_word_equals_whole_texts():
    rng = random.Random(4)
    pieces = ["the", "it's", "Straße", "ΣΑΣ", "é", "́x", "<|endoftext|>", " ", "\t", "\r\n", "\x85", "\x1c", "12", "|", "a|b", "漢字", "a_b***", "İ", "\U0001f600", " "]
    pieces += ["H\u0331", "J", "\u030c", "<|ENDOFTEXT|>", "'S", "'", "$", "é.", "—", "don't,", "\u212a"]
    encoder = token_store.Encoder(TOKENIZER, by_word=True)
    for _ in range(500):
        texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", "  ", "\n"]) for _ in range(rng.randint(0, 12))) for _ in range(4)]
        whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(texts)] == whole


def test_accented_capitals_and_marks():
    rng = random.Random(5)
    pieces = ["É", "À", "Þ", "×", "÷", "ß", "ÿ", "Ÿ", "a", "T", "T\u0344", "É\u0301", ",", "'s", "|", "1", "\t", "\x0b", "\x1f", "\xa0", "<|endoftext|>"]
    encoder = token_store.Encoder(TOKENIZER, by_word=True)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 9))) for _ in range(4000)]
    whole = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(texts)] == whole


def test_tasks_of_a_process_share_an_encoder(spark, tmp_path, monkeypatch):
    docs, sent, loaded = documents(spark, [(1, "cat")]), [], []
    send, load = type(docs).mapInPandas, token_store.Encoder.__init__
    monkeypatch.setattr(type(docs), "mapInPandas", lambda df, task, schema: sent.append(cloudpickle.dumps(task)) or send(df, task, schema))
    token_store.write(docs, str(tmp_path / "t"), TOKENIZER, end_id=1, by_word=True)
    monkeypatch.setattr(token_store.Encoder, "__init__", lambda self, *given: loaded.append(given) or load(self, *given))
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    for _ in range(2):
        task = cloudpickle.loads(sent[0])
        assert len(list(task(iter([pd.DataFrame({"id": ["1"], "text": ["cat"]})])))) == 1
    assert len(loaded) <= 1


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(token_store, "KNOWN_WORDS", 5)
    monkeypatch.setattr(token_store, "TOGETHER", 8)
    texts = ["a b c", None, "d e f g h i", "a b", "", "i h g"]
    by_word, whole = (token_store.Encoder(TOKENIZER, by_word=b) for b in (True, False))
    assert list(by_word.encode(texts)) == list(whole.encode(texts))


def test_each_different_word_is_looked_up_once():
    class Counted(dict):
        asked = 0

        def get(self, *args):
            self.asked += 1
            return super().get(*args)

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    encoder = token_store.Encoder(TOKENIZER, by_word=True)
    texts = ["cat dog " * 5000, "dog cat"]
    before = list(encoder.encode(texts))
    encoder.known = Counted(encoder.known)
    assert list(encoder.encode(texts)) == before == list(token_store.Encoder(TOKENIZER, by_word=False).encode(texts))
    assert 0 < encoder.known.asked <= 3


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 300)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["cat", "dog", "thanedble", "of"]) for _ in range(rng.randint(0, 60)))) for i in range(200)]
    rows += [(None, "cat"), (7, "cat again"), (2**60 + 1, None), (500, "dog " * 5000)]
    rng.shuffle(rows)
    path = str(tmp_path / "tokens")
    token_store.write(documents(spark, rows), path, TOKENIZER, end_id=1, by_word=True)
    got = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    encode = token_store.Encoder(TOKENIZER, by_word=False).encode
    ids = [(i, t + np.uint32(1).tobytes()) for (i, _), t in zip(rows, encode([t for _, t in rows]), strict=True)]
    assert Counter((i, len(b) // 4, zlib.crc32(b)) for i, b in ids) == Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got)
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1]]
    cat = int(np.frombuffer(next(encode(["cat"])), np.uint32)[0])
    found = Counter({(r["doc_id"], r["n"]): 1 for r in token_store.find_token(spark, path, cat).collect()})
    assert found == Counter({(i, t.split().count("cat")): 1 for i, t in rows if t and "cat" in t})


def test_empty_table(spark, tmp_path):
    token_store.write(documents(spark, [(1, "a")]).limit(0), str(tmp_path / "t"), TOKENIZER, end_id=1)
    assert token_store.read_documents(spark, str(tmp_path / "t")).count() == 0
