"""Byte-pair encoding and decoding by a tokenization automaton.

The automaton reads tokens.  Its states are the last token read, and an arc leads from one
token to the next exactly when the merge rules leave those two tokens side by side.  It
starts with an arc between any two base symbols, and the merges are applied in order as
gadgets: merge (a, b) removes the arc from a to b, and adds the token ab, which is entered
as a was and left as b was at that moment.  Every word has one path through the result, its
encoding, and the labels of the path's arcs are its decoding.

A full table would hold billions of arcs, nearly all never used, so the compiled automaton
stores one gadget per token, and an arc is worked out from them when first needed and kept.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Marks the end of a word inside this module; no byte symbol uses this character.
WORD_END = "\n"
# Words and arcs kept by a task before it starts afresh, to bound its memory.
KEPT_WORDS = 500_000
KEPT_ARCS = 1_000_000
# Longer words are rarely repeated and are not kept.
LONGEST_KEPT = 40
# A task passes its results on in parts of about this size, so long texts do not pile up in memory.
OUTPUT_BYTES = 4 << 20


class TokenAutomaton:
    """The automaton of an ordered list of merges over a vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        """``end`` is the suffix by which vocabulary and merges mark the last symbol of a word."""
        def own(token: str) -> str:
            return token[:-len(end)] + WORD_END if end and len(token) > len(end) and token.endswith(end) else token

        self.labels = {number: token for token, number in vocab.items()}
        numbers = {own(token): number for token, number in vocab.items()}
        self.merge_rank: dict[tuple[int, int], int] = {}
        # Per token: the rank of the merge that made it and the two tokens it joined.
        self.gadgets: dict[int, tuple[int, int, int]] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        made = {own(a) + own(b) for a, b in merges}
        self.tokens = {token: number for token, number in numbers.items() if token not in made}
        for rank, (a, b) in enumerate(merges):
            left, right, token = own(a), own(b), own(a) + own(b)
            if left in self.tokens and right in self.tokens and self._apart(self.tokens[left], self.tokens[right], rank):
                self.tokens[token] = numbers[token]
                self.gadgets[numbers[token]] = (rank, self.tokens[left], self.tokens[right])
                self.merge_rank[self.tokens[left], self.tokens[right]] = rank
        # The length of the longest token that starts with two given symbols.
        self.reach: dict[str, int] = {}
        for token in self.tokens:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 1))
        self.arcs.clear()

    def _apart(self, left: int, right: int, until: float) -> bool:
        """True when no merge before rank ``until`` joins text across the border of two tokens.

        The token made last is taken apart first, back to the two base symbols at the border.
        Equal merges apply from left to right, so a border inside the right token's own merge
        rank is already lost to the left one.
        """
        while True:
            rank = self.merge_rank.get((left, right))
            if rank is not None and rank < until:
                return False
            left_made, right_made = self.gadgets.get(left), self.gadgets.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or left_made is not None and left_made[0] > right_made[0]:
                until, left = left_made[0], left_made[2]
            else:
                until, right = right_made[0] + 0.5, right_made[1]

    def follows(self, left: int, right: int) -> bool:
        """Whether the automaton has an arc from ``left`` to ``right``."""
        arc = self.arcs.get((left, right))
        if arc is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            arc = self.arcs[left, right] = self._apart(left, right, float("inf"))
        return arc

    def encode(self, word: str) -> list[int]:
        """The tokens of a word, given as byte symbols with the word end marked.

        Takes the longest token that an arc leads to and steps back from places with no way
        on; a prefix has one path only, so a place is never tried twice.
        """
        tokens, arcs, reach, length = self.tokens, self.arcs, self.reach, len(word)
        path, starts, closed = [], [], set()
        at, last, size = 0, None, reach.get(word[:2], 1)
        while at < length:
            for end in range(min(length, at + size), at, -1):
                token = tokens.get(word[at:end])
                if token is None or end in closed:
                    continue
                if last is not None:
                    arc = arcs.get((last, token))
                    if not (self.follows(last, token) if arc is None else arc):
                        continue
                path.append(token)
                starts.append(at)
                at, last, size = end, token, reach.get(word[end:end + 2], 1)
                break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a byte symbol")
                closed.add(at)
                path.pop()
                size = at - starts[-1] - 1
                at, last = starts.pop(), path[-1] if path else None
        return path


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the code points
    from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class WordEncoder(dict):
    """Encodes and decodes whole texts by a lower-casing, word-end BPE vocabulary file.

    As a mapping it keeps, for each word met, its token count, ids as bytes and labels.
    """

    # Texts of these characters are split here; any others by the definition's own rules.
    LATIN = re.compile("[\t-\r -~\u00a0-\u017f]*")
    LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]+"
                             "|[0-9\u00b2\u00b3\u00b9\u00bc-\u00be]"
                             "|[^\\sa-z0-9\u00aa\u00b5\u00ba\u00b2\u00b3\u00b9\u00bc-\u00be\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]+")

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        symbols = byte_symbols()
        self.table = str.maketrans({chr(b): s for b, s in symbols.items()})
        self.bytes = str.maketrans({s: chr(b) for b, s in symbols.items()})
        self.rules = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __missing__(self, word: str) -> tuple[bytes, str]:
        ids = self.automaton.encode(word.encode("utf-8", "surrogateescape").decode("latin-1").translate(self.table) + WORD_END)
        entry = b"".join(i.to_bytes(4, "little") for i in ids), " ".join(map(self.automaton.labels.get, ids))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = entry
        return entry

    def words(self, text: str) -> list[str]:
        """Normalise a text without special tokens and split it, as byte symbols."""
        if self.LATIN.fullmatch(text):
            return self.LATIN_WORDS.findall(text.lower())
        rules = self.rules
        split = rules.pre_tokenizer.pre_tokenize_str(rules.normalizer.normalize_str(text))
        return [piece.translate(self.bytes).encode("latin-1").decode("utf-8", "surrogateescape") for piece, _ in split]

    def run(self, text: str) -> tuple[bytes, str]:
        """A text's ids, as little-endian 32-bit integers, and its decoding."""
        pieces = self.cut.split(text) if self.cut else [text]
        entries = []
        for piece in pieces:
            if piece in self.special:
                entries.append((self.special[piece].to_bytes(4, "little"), piece))
            elif piece:
                entries.extend(map(self.__getitem__, self.words(piece)))
        if not entries:
            return b"", ""
        ids, labels = zip(*entries)
        return b"".join(ids), " ".join(labels)


_ENCODERS: dict[str, WordEncoder] = {}


def encode_texts(docs: DataFrame, vocabulary: str, outputs: str = "digests") -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id long, text string).

    ``vocabulary`` is the path of a tokenizer definition with word ends and byte-level
    symbols.  Returns one row per input row: doc_id, n_tokens, and either ids_sha256 and
    decoded_sha256 (``outputs="digests"``: the ids as little-endian unsigned 32-bit integers,
    and the decoded text in UTF-8) or token_ids and decoded themselves (``"tokens"``).  Null
    and empty texts have no tokens.  Each task builds the automaton once and keeps the words
    it has met, so a frequent word is encoded once.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    shared = _broadcast(docs.sparkSession, definition)
    name = hashlib.sha256(definition.encode()).hexdigest()
    digests = outputs == "digests"

    def run(batches):
        encoder = _ENCODERS.get(name)
        if encoder is None:
            encoder = _ENCODERS[name] = WordEncoder(shared.value)
        yield from _encode_batches(encoder, batches, digests)

    schema = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
              else "doc_id long, n_tokens long, token_ids array<long>, decoded string")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _encode_batches(encoder: WordEncoder, batches: Iterable[pa.RecordBatch], digests: bool) -> Iterator[pa.RecordBatch]:
    """The rows of ``encode_texts``, passed on whenever ``OUTPUT_BYTES`` are ready."""
    names = ["doc_id", "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("token_ids", "decoded"))]
    for batch in batches:
        start, size, counts, ids, decoded = 0, 0, [], [], []
        for row, text in enumerate(batch["text"], 1):
            numbers, labels = encoder.run(text.as_py() or "")
            counts.append(len(numbers) // 4)
            if digests:
                numbers, labels = hashlib.sha256(numbers).hexdigest(), hashlib.sha256(labels.encode("utf-8")).hexdigest()
            ids.append(numbers)
            decoded.append(labels)
            size += len(numbers) + len(labels)
            if size >= OUTPUT_BYTES or row == batch.num_rows:
                lists = pa.array(ids, pa.string()) if digests else _id_lists(ids)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, row - start), pa.array(counts, pa.int64()), lists, pa.array(decoded, pa.string())], names)
                start, size, counts, ids, decoded = row, 0, [], [], []


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    """Lists of token ids from their bytes, without a Python object for each id."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4").astype("int64")))


def _broadcast(spark: SparkSession, definition: str):
    """Send the tokenizer definition, a file of fixed size, to every executor once."""
    return spark.sparkContext.broadcast(definition)
