import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from vigilant.llm import packing


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_cheapest_windows_match_all_choices():
    rng = random.Random(2)
    for _ in range(60):
        places = np.cumsum([rng.randint(1, 6) for _ in range(9)])
        costs = np.array([rng.choice([0, 1, 4]) for _ in places])

        def total(ends, places=places, costs=costs):
            sizes = np.diff([0, *ends])
            return sum(10 - sizes) + sum(costs[np.isin(places, ends)]) if max(sizes) <= 10 else 10**9

        inner = places[:-1].tolist()
        best = min(total([*c, places[-1]]) for n in range(9) for c in itertools.combinations(inner, n))
        assert total(packing.choose_ends(places, costs, 10)) == best


def test_encoder_agrees_with_the_tokenizer():
    plain = Tokenizer.from_file(tokenizer_file())
    encoder = packing.WordEncoder(plain.to_str())
    # Made-up words: several alphabets, runs of punctuation, control strings and odd white space.
    texts = ["", "ÀÉÎ éa. e\u0301a ÿ Ÿ œuvre ß ẞ ÷ × µm ªº Ünï,ç ñ??? İİ Ωσς 1a a1 x$$$ A\\b ~~ ``q`` _ |> dog|>",
             "<|endoftext|> <|ENDOFTEXT|> end'. '' ''s S's! x\u00a0y\x85", "a" * 5000 + "." * 300,
             "Hello, world!!  it's 2024 é", "a<|endoftext|>b \x1c x|y| 'twas don't", "ÀÉ ΑΣ ﬁ ½ 漢字 é 😀.\n\tEnd?!"]
    for text, ids in zip(texts * 2, encoder.encode(texts * 2), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_cover_all_tokens(spark, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["one", "two.", "three", "four!"], k=rng.randint(0, 90))) for _ in range(200)]
    texts += [None, "", "word " * 20_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "x", 0)], "doc_id long, text string, length int")
    pieces = packing.pack_documents(docs, tokenizer_file(), length=64).toPandas()
    plain = Tokenizer.from_file(tokenizer_file())
    for doc_id, own in pieces.dropna(subset="doc_id").sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*plain.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == np.r_[0, own["length"].cumsum()[:-1]].tolist()
    assert pieces["doc_id"].nunique() == len(texts) and pieces["doc_id"].isna().sum() == 1
    sizes = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == np.r_[0, own["length"].cumsum()[:-1]].tolist()
        sizes.append(own["length"].sum())
    padding = sum(64 - n for n in sizes if n & (n - 1))
    assert max(sizes) <= 64 and padding < 0.05 * sum(sizes)
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).count() == 0
