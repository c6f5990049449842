"""Pack tokenised documents, in their order, into training sequences of fixed length.

The tokens of a task's documents form one stream. Dynamic programming chooses where
the windows end: best at the end of a document, else at the end of a sentence, and
inside a sentence only where this saves padding. It minimises padding plus a penalty
for every document that is cut. A window reaches back at most ``length`` tokens, so
the cheapest predecessor is the minimum of a sliding range, kept in a monotone queue.
"""

from __future__ import annotations

import os
import re
import string
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
#: Cost of a window end, in padding tokens, by where it falls.
AT_DOCUMENT, AT_SENTENCE, IN_SENTENCE = 0, 4, 24
#: Sentences longer than this also get window ends inside, this many tokens apart.
LONGEST_SENTENCE = 128
#: Tokens for which windows are chosen at once; what the last window holds moves on to the next block.
BLOCK = 1 << 20
#: Words whose ids a task remembers, and texts that are split into words at once.
MEMORY, TEXTS = 500_000, 64
#: ASCII punctuation but the apostrophe, which also joins letters.
PUNCTUATION = string.punctuation.replace("'", "")
#: Words of Latin-1 letters, which composing Unicode normal forms leave as they are.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: How a byte-level vocabulary spells these letters.
BYTE_LEVEL = {c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(c))[0][0]
              for c in range(0xC0, 0x100)}


class WordEncoder:
    """Token ids of white-space separated words, remembered for the next time.

    The tokenizer must ignore case and not look across white space. Ids are
    little-endian unsigned 32-bit numbers. Latin letters, with or without punctuation behind
    them, go straight to the byte-level vocabulary; all other words through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        size = self.tokenizer.get_vocab_size()
        self.codes = [i.to_bytes(4, "little") for i in range(size)]
        ends = [i for token, i in self.tokenizer.get_vocab().items() if re.fullmatch(r"[.!?]+</w>", token)]
        self.sentence_end = np.zeros(size + 1, bool)
        self.sentence_end[ends] = True

    def encode_new(self, words: set[bytes]) -> None:
        """Remember the ids of ``words``."""
        known, parts, codes, tokenize = self.known, self.parts, self.codes, self.tokenizer.model.tokenize

        def part(text: str) -> bytes:
            if text not in parts:
                spelled = text if text.isascii() else text.translate(BYTE_LEVEL)
                parts[text] = b"".join([codes[token.id] for token in tokenize(spelled)])
            return parts[text]

        other = []
        for word in words:
            text = word.decode()
            letters = text.rstrip(PUNCTUATION)
            if LATIN.fullmatch(letters):
                known[word] = part(letters.lower()) + part(text[len(letters):])
            else:
                other.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        known.update((w, b"".join([codes[i] for i in c.ids])) for w, c in zip(other, found, strict=True))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.known) > MEMORY:
            self.known.clear()
            self.parts = {"": b""}
        split = [text.encode().split() for text in texts]
        self.encode_new(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def choose_ends(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Window ends among ``places`` that minimise padding plus costs; the last place is always one.

    ``places`` rise from above 0, with gaps of at most ``length``.
    """
    at, cost = [0, *places.tolist()], [0, *costs.tolist()]
    total, back = [0] * len(at), [0] * len(at)  # windows' length and costs up to here
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        back[j] = queue[0]
        total[j] = total[queue[0]] + length + cost[j]
        while queue and total[queue[-1]] >= total[j]:
            queue.pop()
        queue.append(j)
    ends, j = [], len(at) - 1
    while j:
        ends.append(at[j])
        j = back[j]
    return ends[::-1]


def window_places(tokens: np.ndarray, document_ends: np.ndarray, sentence_end: np.ndarray,
                  length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of this stream may end, and the cost of each place."""
    sentences = np.flatnonzero(sentence_end[tokens]) + 1
    places = np.union1d(sentences, document_ends)
    step = min(LONGEST_SENTENCE, length)
    starts = np.r_[0, places[:-1]]
    n = (places - starts - 1) // step  # further places inside long sentences
    inside = np.repeat(starts, n) + step * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + 1)
    every = np.union1d(places, inside)
    cost = np.full(len(every), IN_SENTENCE)
    cost[np.isin(every, sentences, assume_unique=True)] = AT_SENTENCE
    cost[np.isin(every, document_ends, assume_unique=True)] = AT_DOCUMENT
    return every, cost


def powers_of_two(n: int) -> list[int]:
    """n as a sum of falling powers of two, which need no padding."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


class Packer:
    """Turns a stream of documents into pieces, block by block."""

    def __init__(self, sentence_end: np.ndarray, length: int, first_sequence: int):
        self.sentence_end, self.length, self.sequence = sentence_end, length, first_sequence
        self.waiting: list[tuple] = []  # (doc_id, start, ids, doc_tokens)
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, 0, ids, len(ids)))
        self.size += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of all windows but the last one, or with it at the end of the stream."""
        if not self.size:
            return []
        doc_ends = np.cumsum([len(ids) for _, _, ids, _ in self.waiting])
        tokens = np.concatenate([ids for _, _, ids, _ in self.waiting])
        ends = choose_ends(*window_places(tokens, doc_ends, self.sentence_end, self.length), self.length)
        begin = ends[-2] if len(ends) > 1 else 0
        if last:
            rest = powers_of_two(len(tokens) - begin)
            if self.length - (len(tokens) - begin) > IN_SENTENCE * (len(rest) - 1):
                ends = [*ends[:-1], *(begin + np.cumsum(rest)).tolist()]
        else:
            ends = ends[:-1]
        stop = ends[-1] if ends else 0
        cuts = np.union1d(ends, doc_ends)
        rows, left = [], []
        begins = np.r_[0, cuts[:-1]]
        docs = np.searchsorted(doc_ends, begins, side="right")
        windows = np.searchsorted(ends, begins, side="right")
        starts = np.r_[0, ends]
        for a, b, d, w in zip(begins.tolist(), cuts.tolist(), docs.tolist(), windows.tolist(), strict=True):
            doc_id, start, ids, doc_tokens = self.waiting[d]
            inside = a - (int(doc_ends[d]) - len(ids))
            piece = ids[inside:inside + b - a]
            if a < stop:
                rows.append((doc_id, start + inside, b - a, piece.tobytes(), doc_tokens,
                             self.sequence + w, a - int(starts[w])))
            else:
                left.append((doc_id, start + inside, piece, doc_tokens))
        self.sequence += len(ends)
        self.waiting, self.size = left, len(tokens) - stop
        return rows


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Split all documents into pieces and lay these end to end in sequences.

    Returns doc_id, start (the document's ids before the piece), length, ids (unsigned
    little-endian 32-bit), doc_tokens, sequence_id and offset (place in the sequence).
    Every document ends with ``end_id``, also a null or empty one, which is just that.
    Sequences hold at most ``length`` ids; shorter ones are meant to be padded to
    ``length``, but for those whose size is a power of two, into which the end of a
    task's stream is split if that is cheaper. Rows with the same doc_id are packed
    separately, and a null doc_id stays null; other columns are ignored. An empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    columns = [field.split()[0] for field in PIECES.split(", ")]
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = WordEncoder(definition.value)
        packer = Packer(encoder.sentence_end, length, TaskContext.get().partitionId() << 33)

        def frame(last: bool) -> pd.DataFrame:
            rows = pd.DataFrame(packer.pack(last), columns=columns)
            return rows.astype({"doc_id": "Int64"})

        for batch in batches:
            doc_ids = batch["doc_id"].astype("Int64")
            for i in range(0, len(batch), TEXTS):
                codes = encoder.encode(batch["text"][i:i + TEXTS])
                for doc_id, ids in zip(doc_ids[i:i + TEXTS], codes, strict=True):
                    packer.add(None if doc_id is pd.NA else int(doc_id), np.frombuffer(ids + end, "<u4"))
                    if packer.size >= BLOCK:
                        yield frame(last=False)
        yield frame(last=True)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(pieces, PIECES)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids instead of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
