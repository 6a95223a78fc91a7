"""Byte-pair encoding by a deterministic automaton built from the merge list.

The automaton reads tokens. After a token, its state says which tokens may
follow in a correct encoding. It starts with one arc per symbol and no limits;
each merge (u, v) then adds a gadget, in the order of the list:

- the state after u loses its arc v, as u followed by v is now one token;
- a new arc uv appears wherever u could be followed;
- the state after uv starts as a copy of the state after v.

A copied state is stored as a reference to the one it was copied from, with the
number of the merge that made it. So the table holds a few numbers per merge,
and looking up an arc follows those references back to the merge that cut it, or
to the start. Every word has exactly one path through the automaton whose arc
labels spell it. These labels are its encoding, and printing them decodes it.

Words are read byte by byte, many words at once as numpy arrays. One table (`LabelTable`)
says which labels end with the bytes read so far. Of these, the path continues with the
one label that may follow the last arc before it.

A very long word would leave the arrays nearly empty, so it is read by itself, through a
table of transitions on bytes. After some bytes, all that matters for the rest of the word
is the longest suffix that an arc label may start with, and the last arc of the path up to
each place in it. Each such situation is a state of the table, and each transition is
worked out from the arcs when a word first takes it.

The files read are those of the `tokenizers` library with a BPE model, a word-end
suffix and byte-level symbols. Texts give the same ids as with that library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pacekit.llm.textarrays import HashIndex, blocks, mix

#: Encoded words and table states that each worker remembers; only speed depends on it.
REMEMBERED_WORDS = 100_000
KNOWN_STATES = 20_000
#: Bytes of texts that are encoded together, and of a word that is read by itself.
TEXT_BYTES = 1_000_000
LONG_WORD = 100
#: Ids whose labels are printed together.
PRINTED = 500_000
#: Letters and numbers that Unicode assigned after version 16. The `tokenizers` library takes
#: them for unassigned, so they are neither when texts are split.
NEWER_CHARACTERS = "".join(
    "-".join(chr(int(code, 16)) for code in span.split("-")) for span in """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""".split())
#: Characters below this one are in all versions alike: Latin, Greek, Cyrillic and Armenian.
COMMON = 0x558
UNCOMMON = re.compile(f"[{chr(COMMON)}-\U0010ffff]")
#: Capital letters newer than Python's own Unicode tables, and their small letters.
NEWER_CASE = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
    0xA7DC: 0x19B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}
NEWER_CAPITALS = re.compile(f"[{''.join(map(chr, NEWER_CASE))}]")
#: Marks in place of an arc: before a word, and where no path leads.
WORD_START, NO_ARC = -1, -2
#: A number above those of all merges.
NEVER = 2**31 - 1
#: Remembered answers to whether a token may follow another: 2 ** ANSWER_BITS.
ANSWER_BITS = 20


def _pair_keys(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(states.astype(np.uint64) << np.uint64(32) | tokens.astype(np.uint64) + np.uint64(1))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all others for the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class LabelTable:
    """Which labels end where, in bytes read one after another.

    A state stands for the longest suffix read that some label starts with; `step` leads
    from states and bytes to the next states. Label k of a state is followed through
    `shorter` to the next shorter one that ends at the same place; 0 is none. Labels that
    end a word are numbered after the others, from `states` on.

    Many states have no longer label, and go on like the longest suffix that has one. They
    share its row of `next`. A byte that only stands alone in labels leads to the same state
    from everywhere, which is in `alone`; all such bytes share column 0.
    """

    def __init__(self, inside: dict[bytes, int], ending: dict[bytes, int]):
        nodes = {b"": 0}
        for label in sorted({*inside, *ending}, key=len):
            for n in range(1, len(label) + 1):
                nodes.setdefault(label[:n], len(nodes))
        children: list[list[tuple[int, int]]] = [[] for _ in nodes]
        for read, node in nodes.items():
            if read:
                children[nodes[read[:-1]]].append((read[-1], node))
        self.states = len(nodes)
        joined = sorted({byte for label in nodes if len(label) > 1 for byte in label})
        self.column = np.zeros(256, np.int32)
        self.column[joined] = np.arange(1, len(joined) + 1)
        self.alone = np.zeros(256, np.int32)
        for byte, child in children[0]:
            self.alone[byte] = 0 if self.column[byte] else child
        self.row = np.zeros(self.states, np.int32)
        self.next = np.zeros((1 + sum(map(bool, children[1:])), len(joined) + 1), np.int32)
        rows = 1
        self.token = np.full(2 * self.states, NO_ARC, np.int32)
        longest, shorter = [0] * (2 * self.states), [0] * (2 * self.states)
        suffix = [0] * self.states      # the longest shorter suffix that is a state, too
        for read in sorted(nodes, key=len):
            node = nodes[read]
            self.row[node] = self.row[suffix[node]]
            if node and children[node]:
                self.next[rows] = self.next[self.row[node]]
                self.row[node] = rows
                rows += 1
            row = self.next[self.row[node]]
            for byte, child in children[node]:
                if self.column[byte]:
                    suffix[child] = int(row[self.column[byte]])
                    row[self.column[byte]] = child
            for labels, shift in ((inside, 0), (ending, self.states)):
                at, rest = node + shift, longest[suffix[node] + shift]
                shorter[at] = rest
                longest[at] = at if read in labels else rest
                if read in labels:
                    self.token[at] = labels[read]
        self.longest, self.shorter = np.array(longest, np.int32), np.array(shorter, np.int32)

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The states after one more byte each."""
        return self.next[self.row[states], self.column[data]] + self.alone[data]


class MergeAutomaton:
    """Tokens as arcs; see the module's description. Words and labels are bytes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str,
                 symbols: list[str] | None = None):
        self.suffix = suffix
        self.ids = vocabulary
        size = max(vocabulary.values(), default=-1) + 1
        self.cut: dict[tuple[int, int], int] = {}   # merge that removed arc v after u
        self.made = [-1] * size                     # merge that made the token, -1: a symbol
        self.left = [-1] * size
        self.right = [-1] * size
        self.arcs: dict[str, int] = {t: i for t, i in vocabulary.items()
                                     if len(t.removesuffix(suffix)) == 1}
        for k, (u, v) in enumerate(merges):
            self._add_gadget(k, u, v)
        self._spell(symbols or byte_symbols())

    def _spell(self, symbols: list[str]) -> None:
        """Labels as bytes: of arcs inside a word, of those that end one, and all they start with."""
        byte_of = {symbol: byte for byte, symbol in enumerate(symbols)}
        self.inside: dict[bytes, int] = {}
        self.ending: dict[bytes, int] = {}
        self.length = [0] * len(self.made)
        self.beginnings = {b""}
        for label, token in self.arcs.items():
            plain = label.removesuffix(self.suffix)
            spelled = bytes(byte_of[c] for c in plain)
            (self.inside if plain == label else self.ending)[spelled] = token
            self.length[token] = len(spelled)
            self.beginnings.update(spelled[:n] for n in range(1, len(spelled)))
        self.table = LabelTable(self.inside, self.ending)
        self.made, self.left, self.right, self.length = (
            array("i", numbers) for numbers in (self.made, self.left, self.right, self.length))
        pairs = np.array(list(self.cut), np.uint64).reshape(-1, 2)
        self.cut_pairs = HashIndex(_pair_keys(*pairs.T))
        self.cut_by = np.array([*self.cut.values(), NEVER], np.int32)   # -1, not found: never
        self.answers = np.full(2**ANSWER_BITS, 2**64 - 1, np.uint64)   # no pair has this number
        self._forget()

    def _forget(self) -> None:
        """Start the table of transitions anew, with the state before a word."""
        self.states: dict[tuple, int] = {}
        self.tails: list[tuple] = []                  # of each state: suffix, and last arc up to each place in it
        self.next: list[dict[int, int]] = []
        self.last: list[dict[int, int]] = []          # arc that ends a word with this byte
        self._state(b"", (WORD_START,))

    def _state(self, suffix: bytes, before: tuple) -> int:
        key = suffix, before
        if key not in self.states:
            self.states[key] = len(self.tails)
            self.tails.append(key)
            self.next.append({})
            self.last.append({})
        return self.states[key]

    def _add_gadget(self, k: int, u: str, v: str) -> None:
        first, second, merged = self.arcs.get(u), self.arcs.get(v), self.ids.get(u + v)
        if first is None or second is None or merged is None or not self.follows(first, second):
            return   # no word ever has u followed by v when this merge's turn comes
        self.cut[first, second] = k
        if self.made[merged] < 0 and u + v not in self.arcs:
            self.made[merged], self.left[merged], self.right[merged] = k, first, second
            self.arcs[u + v] = merged

    def follows(self, state: int, token: int) -> bool:
        """Is there an arc `token` in the state after the token `state`?"""
        made, cut = self.made, self.cut
        before = len(cut) + len(made) + 1 << 32
        while True:
            merge = cut.get((state, token))
            if merge is not None and merge < before:
                return False
            if made[token] >= made[state]:
                if made[token] < 0:
                    return True
                # Equal merges apply from left to right, so this merge itself counts too.
                before, token = made[token] + 1, self.left[token]
            else:
                before, state = made[state], self.right[state]

    def follow(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """`follows` for many pairs. Recent answers are remembered, each with its pair."""
        pairs = states.astype(np.uint64) << np.uint64(32) | tokens.astype(np.uint64) << np.uint64(1)
        slots = mix(pairs) >> np.uint64(64 - ANSWER_BITS)
        known = self.answers[slots]
        new = np.flatnonzero(known >> np.uint64(1) != pairs >> np.uint64(1))
        if len(new):
            known[new] = pairs[new] | self._work_out(states[new], tokens[new])
            self.answers[slots[new]] = known[new]
        return (known & np.uint64(1)).astype(bool)

    def _work_out(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        made, left, right = (np.frombuffer(numbers, np.int32) for numbers in (self.made, self.left, self.right))
        result, rows = np.zeros(len(state), bool), np.arange(len(state))
        before = np.full(len(state), NEVER, np.int32)
        while len(rows):
            open_ = self.cut_by[self.cut_pairs.find(_pair_keys(state, token))] >= before
            rows, state, token = rows[open_], state[open_], token[open_]
            newer = made[token] >= made[state]
            symbols = newer & (made[token] < 0)
            result[rows[symbols]] = True
            before = np.where(newer, made[token] + 1, made[state])
            state, token = np.where(newer, state, right[state]), np.where(newer, left[token], token)
            rows, state, token, before = (x[~symbols] for x in (rows, state, token, before))
        return result

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of pre-split words, as int32 bytes. What no arc spells is left out."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        size, starts = sizes[order], (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(words), np.uint8)
        # Last arc of the path up to each place of each word, if there is one.
        places = starts + order
        last = np.full(len(data) + len(words), NO_ARC, np.int32)
        last[places] = WORD_START
        length = np.frombuffer(self.length, np.int32)
        table, state = self.table, np.zeros(len(words), np.int32)
        for read in range(1, int(size.max(initial=0)) + 1):
            inner, reached = np.searchsorted(-size, [-read, -read + 1])
            state = table.step(state[:reached], data[starts[:reached] + read - 1])
            label = state.copy()
            label[inner:] += table.states
            label = table.longest[label]
            rows = np.flatnonzero(table.token[label] >= 0)
            label = label[rows]
            while len(rows):
                token = table.token[label]
                before = last[places[rows] + read - length[token]]
                fits = before == WORD_START
                pairs = np.flatnonzero(before >= 0)
                fits[pairs] = self.follow(before[pairs], token[pairs])
                last[places[rows[fits]] + read] = token[fits]
                label = table.shorter[label]
                more = ~fits & (table.token[label] >= 0)
                rows, label = rows[more], label[more]
        return self._paths(last, (np.cumsum(sizes) - sizes) + np.arange(len(words)), sizes)

    def _paths(self, last: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The arcs of each word, found from its end to its start."""
        length = np.frombuffer(self.length, np.int32)
        rows, at, steps = np.arange(len(places)), places + sizes, []
        counts = np.zeros(len(places), np.int64)
        while len(rows):
            token = last[at]
            on = token >= 0
            rows, at, token = rows[on], at[on], token[on]
            steps.append((rows, token))
            counts[rows] += 1
            at = at - length[token]
        ends = np.cumsum(counts)
        ids = np.empty(counts.sum(), np.int32)
        for back, (rows, token) in enumerate(steps, 1):
            ids[ends[rows] - back] = token
        joined, ends = ids.tobytes(), (4 * ends).tolist()
        return [joined[a:b] for a, b in zip([0, *ends], ends)]

    def _arc(self, labels: dict[bytes, int], read: bytes, before: tuple) -> int:
        """The one arc that continues the path to the end of what was read."""
        for place, state in enumerate(before):
            token = labels.get(read[place:])
            if token is not None and state != NO_ARC and (state == WORD_START or self.follows(state, token)):
                return token
        return NO_ARC

    def _step(self, state: int, byte: int) -> int:
        """Work out a transition: the arc up to here, and what is left that an arc may start with."""
        suffix, before = self.tails[state]
        read = suffix + bytes([byte])
        before += (self._arc(self.inside, read, before),)
        start = next(n for n in range(len(read) + 1) if read[n:] in self.beginnings)
        to = self.next[state][byte] = self._state(read[start:], before[start:])
        return to

    def _end(self, state: int, byte: int) -> int:
        suffix, before = self.tails[state]
        token = self.last[state][byte] = self._arc(self.ending, suffix + bytes([byte]), before)
        return token

    def encode(self, word: bytes) -> list[int]:
        """Ids of one pre-split word. What no arc spells is left out."""
        if len(self.tails) > KNOWN_STATES:
            self._forget()
        state, path, following = 0, [0], self.next
        for byte in word[:-1]:
            to = following[state].get(byte)
            state = self._step(state, byte) if to is None else to
            path.append(state)
        token = self.last[state].get(word[-1])
        if token is None:
            token = self._end(state, word[-1])
        ids, at = [], len(word)
        while token >= 0:
            ids.append(token)
            at -= self.length[token]
            token = self.tails[path[at]][1][-1]
        return ids[::-1]


class Tokenizer:
    """Splits, encodes and decodes whole texts as a tokenizer file says."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]],
                                        model["end_of_word_suffix"])
        known = common = split["pattern"]["Regex"]
        for kind in (r"\p{L}", r"\p{N}", r"\s"):
            members = regex.findall(kind, "".join(map(chr, range(COMMON))))
            common = common.replace(kind, "".join(map(re.escape, members)))
        for kind in (r"\p{L}", r"\p{N}"):
            known = known.replace(kind, f"[{kind}--[{NEWER_CHARACTERS}]]")
        self.pieces = regex.compile(known, regex.V1)
        self.common_pieces = re.compile(common)   # the same for common characters, and several times faster
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.special_ids = {"\n" + t: np.int32(i).tobytes() for t, i in special.items()}
        self.known = dict(self.special_ids)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces of text and remember their ids as int32 bytes."""
        words = [piece.encode() for piece in pieces]
        long = {n for n, word in enumerate(words) if len(word) > LONG_WORD}
        short = [b"" if n in long else word for n, word in enumerate(words)]
        self.known.update(zip(pieces, self.automaton.encode_words(short)))
        for n in long:
            self.known[pieces[n]] = array("i", self.automaton.encode(words[n])).tobytes()

    def _parts(self, text: str) -> list[str]:
        """The text's pieces, normalised; white space is in none of them.

        Special tokens stand between them, each marked by a line break in front.
        """
        parts = []
        for part in self.special_pattern.split(text) if "<|" in text else (text,):
            if part in self.special:
                parts.append("\n" + part)
                continue
            if not part.isascii():
                # Letters are lowered one by one: a final sigma is not special.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            if part.isascii() or not UNCOMMON.search(part):
                parts += self.common_pieces.findall(part)
            else:
                parts += self.pieces.findall(part.translate(NEWER_CASE) if NEWER_CAPITALS.search(part) else part)
        return parts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as int32 bytes."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict(self.special_ids)
        parts = [self._parts(t) for t in texts]
        new = list(set().union(*parts).difference(self.known))
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


def encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[pa.ListArray]:
    """The ids of each text; a null text has none.

    Results leave in small parts: a batch of ids would take several times its texts' room.
    """
    for block in blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", TEXT_BYTES):
        encoded = tokenizer.encode([t or "" for t in block.column(0).to_pylist()])
        offsets = np.zeros(len(encoded) + 1, dtype=np.int32)
        np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))


def token_labels(specification: str) -> pa.Array:
    """The label of each id, by a tokenizer file."""
    spec = json.loads(specification)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    labels = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        labels[i] = token
    return pa.array(labels, pa.string())


def print_labels(ids: pa.Array, labels: pa.Array) -> Iterator[pa.Array]:
    """The labels of each list of ids, joined by single spaces; a null list prints nothing.

    About PRINTED ids are printed at a time, as labels take much more room than ids.
    """
    offsets, at = ids.offsets.to_numpy(), 0
    while at < len(ids):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PRINTED, "right")) - 1)
        own = labels.take(ids.values.slice(offsets[at], offsets[to] - offsets[at]))
        lists = pa.ListArray.from_arrays(pa.array(offsets[at:to + 1] - offsets[at]), own)
        yield pc.if_else(ids.slice(at, to - at).is_valid(), pc.binary_join(lists, " "), "")
        at = to


def decimal_ids(ids: Column | str) -> Column:
    """Ids in decimal, joined by single spaces."""
    return F.coalesce(F.array_join(F.col(ids).cast("array<string>") if isinstance(ids, str)
                                   else ids.cast("array<string>"), " "), F.lit(""))


_loaded: dict[Callable, tuple] = {}


def _load(make: Callable, specification: str):
    """What `make` reads from the specification; each worker reads it once."""
    if make not in _loaded or _loaded[make][0] != specification:
        _loaded[make] = specification, make(specification)
    return _loaded[make][1]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _specification(spark: SparkSession, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def codec(spark: SparkSession, path: str) -> tuple[Callable[[Column], Column],
                                                   Callable[[Column], Column]]:
    """(encode, decode) as column functions: text to array<int>, array<int> to text.

    Null reads as an empty text, and an empty text has no ids. White space
    separates words and is not encoded, so decoding gives the tokens joined by
    single spaces, each word's last one with the vocabulary's word-end suffix.

    Spark evaluates a deterministic function anew for each column made from its result.
    `encode` is marked as non-deterministic, though it isn't, so every text is encoded once.
    """
    specification = _specification(spark, path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from encode_texts(texts, _load(Tokenizer, specification.value))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from print_labels(ids, _load(token_labels, specification.value))

    return encode.asNondeterministic(), decode


def round_trip(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """Text to struct<ids: array<int>, decoded: string>, as the two functions of `codec` give them.

    Spark runs each function in a Python process of its own, and these take turns, so in the
    end all of them hold the tokenizer. One function for both needs half as many processes.
    """
    specification = _specification(spark, path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, labels = _load(Tokenizer, specification.value), _load(token_labels, specification.value)
        for texts in batches:
            for ids in encode_texts(texts, tokenizer):
                at = 0
                for decoded in print_labels(ids, labels):
                    yield pa.StructArray.from_arrays([ids.slice(at, len(decoded)), decoded], ["ids", "decoded"])
                    at += len(decoded)

    return both.asNondeterministic()
