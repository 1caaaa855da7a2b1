"""SentencePiece encoding and decoding for BPE models, by backtracking over vocabulary matches.

The library joins the best-scoring pair of neighbours until none is left.  The result is the
only sequence of pieces in which every two neighbours, joined up afresh, come out as those two
pieces again.  So a word is read from left to right: a trie gives the longest piece at a position, a
piece that does not fit behind its neighbour gives way to its next shorter beginning, and
positions with no way on are marked as failed.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# Stands for a space inside pieces.
SPACE = "▁"
# Words and pairs kept by a task before it starts afresh, to bound its memory.
KEPT_WORDS = 500_000
KEPT_PAIRS = 1_000_000
# Longer words are rarely repeated and are not kept.
LONGEST_KEPT = 40


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text only between characters that no piece holds side by side."""
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        return re.compile("(?s).+")
    # Word characters that some piece joins to punctuation count as punctuation.
    beside = re.compile(rf"\w(?=[^\w{SPACE}])|(?<=[^\w{SPACE}])\w")
    odd = sorted({c for p in pieces for c in beside.findall(p)})
    letter, mark = rf"[^\W{''.join(odd)}]", "|".join([rf"[^\w{SPACE}]", *odd])
    if any(re.search(f"{letter}(?:{mark})|(?:{mark}){letter}", p) for p in pieces):
        return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
    return re.compile(f"{SPACE}*(?:{letter}+|(?:{mark})+)|{SPACE}+")


class PieceEncoder(dict):
    """Encodes and decodes texts by a BPE model with byte fallback.

    As a mapping it keeps, for each word met, its ids, as decimals joined by spaces, and its
    decoding.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        special = lambda i: self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)
        numbers = range(self.library.vocab_size())
        pieces = [self.library.id_to_piece(i) for i in numbers]
        self.bytes = [i for i in numbers if self.library.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        self.ids = {pieces[i]: i for i in numbers if not special(i)}
        # Neighbours are joined in the order of these costs.
        self.costs = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.decimals = {piece: str(i) for piece, i in self.ids.items()}
        # What each id stands for in a decoded text, in UTF-8.
        self.surfaces = {str(i): piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()} | {str(i): bytes([b]) for b, i in enumerate(self.bytes)}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, piece)
        self.widest = max(map(len, self.ids))
        self.shorter = {piece: self.beginning(piece[:-1]) for piece in self.ids}
        self.pairs: dict[tuple[str, str], str] = {}
        self.grown: dict[str, list[tuple[float, str, str]] | None] = {}
        self.words = _word_pattern(self.ids)

    def beginning(self, text: str) -> str:
        """The longest piece that begins a text, or else its first character."""
        return next((text[:n] for n in range(len(text), 0, -1) if text[:n] in self.ids), text[:1])

    def fitting(self, left: str, start: str) -> str:
        """The longest piece that begins ``start`` and fits behind ``left``, which may be empty; "" if none does."""
        piece = self.beginning(start)
        while piece and not self.fits(left, piece):
            piece = self.shorter.get(piece, "")
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        self.pairs[left, start] = piece
        return piece

    def fits(self, left: str, right: str) -> bool:
        """Whether joining up ``left + right`` afresh gives these two pieces.

        Each side grows as it does alone until joining across the border costs least; of equal
        costs the leftmost comes first.
        """
        before, after = self.growth(left), self.growth(right)
        if before is None or after is None:
            return False
        if not left:
            return True
        i = j = 0
        while True:
            (cost, _, tail), (other, head, _) = before[i], after[j]
            across = self.costs.get(tail + head, math.inf)
            if across < cost and across <= other:
                return False
            if cost == other == math.inf:
                return True
            if cost <= other:
                i += 1
            else:
                j += 1

    def growth(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The cost of each next join within a piece, with its first and last symbol until then.

        None if the piece's characters do not join up to it.
        """
        if piece not in self.grown:
            if len(self.grown) >= KEPT_PAIRS:
                self.grown.clear()
            symbols, steps = list(piece), []
            while len(symbols) > 1:
                cost, at = min((self.costs.get(a + b, math.inf), at) for at, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if cost == math.inf:
                    break
                steps.append((cost, symbols[0], symbols[-1]))
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            self.grown[piece] = [*steps, (math.inf, piece, piece)] if len(symbols) < 2 else None
        return self.grown[piece]

    def split(self, word: str) -> list[str]:
        """The pieces of a word; a character outside the vocabulary is a piece of its own."""
        length, widest, reach, pairs, shorter = len(word), self.widest, self.matches.longest_prefix, self.pairs, self.shorter
        path, failed, at, last = [], None, 0, ""
        while at < length:
            ahead = word[at:at + widest]
            start = ahead[:reach(ahead)] or ahead[0]
            while True:
                piece = pairs.get((last, start))
                if piece is None:
                    piece = self.fitting(last, start)
                if piece:
                    end = at + len(piece)
                    if failed is None or not failed[end >> 3] >> (end & 7) & 1:
                        break
                    start = shorter.get(piece, "")
                else:
                    failed = failed or bytearray(length // 8 + 1)
                    failed[at >> 3] |= 1 << (at & 7)
                    at -= len(last)
                    start = shorter.get(path.pop(), "")
                    last = path[-1] if path else ""
            path.append(piece)
            at, last = end, piece
        return path

    def decode(self, ids: list[str]) -> str:
        """The text of some pieces, before the leading space that the model adds is removed."""
        return b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")

    def __missing__(self, word: str) -> tuple[str, str]:
        split = self.split(word)
        try:
            ids = [*map(self.decimals.__getitem__, split)]
        except KeyError:
            ids = [i for piece in split for i in ([self.decimals[piece]] if piece in self.ids else [str(self.bytes[b]) for b in piece.encode()])]
        entry = " ".join(ids), self.decode(ids)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = entry
        return entry

    def run(self, text: str) -> tuple[str, str]:
        """A text's ids, closed by the end id, as decimals joined by spaces, and its decoding."""
        entries = [*map(self.__getitem__, self.words.findall(self.library.normalize(text)))]
        entries.append((str(self.library.eos_id()), ""))
        ids, parts = zip(*entries)
        return " ".join(ids), "".join(parts)[1:]


_ENCODERS: dict[str, PieceEncoder] = {}


def encode_pieces(docs: DataFrame, model_file: str, outputs: str = "digests") -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id long, text string).

    ``model_file`` is the path of a SentencePiece model of type BPE with byte fallback, which
    puts a space before every text.  Returns one row per input row, repeated ones too: doc_id,
    n_tokens, and either ids_sha256 and decoded_sha256 (``outputs="digests"``: the decimal ids
    joined by spaces, and the decoded text in UTF-8) or token_ids and decoded (``"tokens"``).
    Null and empty texts have the end id only.  Each task keeps the words it has met.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = hashlib.sha256(model).hexdigest()
    digests = outputs == "digests"

    def run(batches):
        encoder = _ENCODERS.get(name)
        if encoder is None:
            encoder = _ENCODERS[name] = PieceEncoder(shared.value)
        for batch in batches:
            counts, numbers, decoded = [], [], []
            for text in batch["text"]:
                ids, back = encoder.run(text.as_py() or "")
                counts.append(ids.count(" ") + 1)
                numbers.append(hashlib.sha256(ids.encode()).hexdigest() if digests else [*map(int, ids.split(" "))])
                decoded.append(hashlib.sha256(back.encode()).hexdigest() if digests else back)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(numbers, pa.string() if digests else pa.list_(pa.int64())), pa.array(decoded, pa.string())],
                names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["doc_id", "n_tokens", "token_ids", "decoded"]
    schema = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
              else "doc_id long, n_tokens long, token_ids array<long>, decoded string")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
