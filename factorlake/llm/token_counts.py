"""Token counts of whole texts without encoding them.

The tokenizer is compiled to a deterministic transducer.  Its states say what the
text is in the middle of; its transitions say where a token group starts.  Each
group (a word, a number character, a run of signs, a contraction) always has
the same number of tokens, so the count is emitted as a group ends, from a lexicon
that is filled as new groups appear.  Texts are scanned in chunks side by side:
every chunk's map from entry state to exit state is found for all states at once, a
parallel prefix scan composes the maps, and so each chunk knows its true entry state.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factorlake.llm.textarrays import mix, powers

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ALPHABET = 0x250  # Latin letters and signs; a text with any other character is encoded in full
BLANK, LETTER, NUMBER, SIGN, SHORT, LONG, FOREIGN = range(7)
# Next state by character class (rows) and state (columns).  The states are: between
# groups, in a word, after a number, in signs, and one or two letters before a contraction ends.
NEXT_STATE = np.array(
    [
        [0, 0, 0, 0, 0, 0],  # blank
        [1, 1, 1, 1, 0, 4],  # letter
        [2, 2, 2, 2, 2, 2],  # number
        [3, 3, 3, 3, 3, 3],  # sign
        [4, 4, 4, 3, 4, 4],  # apostrophe of a contraction with one letter
        [5, 5, 5, 3, 5, 5],  # apostrophe of a contraction with two letters
    ],
    dtype=np.uint8,
)
STARTS_GROUP = np.array(
    [
        [0, 0, 0, 0, 0, 0],
        [1, 0, 1, 1, 0, 0],
        [1, 1, 1, 1, 1, 1],
        [1, 1, 1, 0, 1, 1],
        [1, 1, 1, 0, 1, 1],
        [1, 1, 1, 0, 1, 1],
    ],
    dtype=bool,
)
CHUNK = 64
LEXICON_BITS = 21


def scan_states(classes: np.ndarray, next_state: np.ndarray = NEXT_STATE) -> np.ndarray:
    """State before each character, starting between groups."""
    n_states = next_state.shape[1]
    step = next_state.ravel()
    chunks = -(-len(classes) // CHUNK)
    padded = np.zeros(chunks * CHUNK, dtype=np.uint8)
    padded[: len(classes)] = classes
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T) * np.uint8(n_states)
    maps = np.repeat(np.arange(n_states, dtype=np.uint8)[:, None], chunks, axis=1)
    for column in columns:
        maps = step[column + maps]
    reach = 1
    while reach < chunks:  # maps[:, i] comes to cover ever more chunks up to i
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    state = np.concatenate([[0], maps[0, :-1]]).astype(np.uint8)
    out = np.empty((CHUNK, chunks), dtype=np.uint8)
    for i, column in enumerate(columns):
        out[i] = state
        state = step[column + state]
    return out.T.reshape(-1)[: len(classes)]


class TokenCounter:
    """A tokenizer compiled for counting."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.kinds = np.full(ALPHABET + 1, FOREIGN, dtype=np.uint8)
        self.lower = np.arange(ALPHABET + 1, dtype=np.uint32)
        for code in range(ALPHABET):
            char = chr(code)
            small = char.lower()
            if len(small) != 1 or ord(small) >= ALPHABET or unicodedata.normalize("NFC", char) != char or 0x80 <= code <= 0xA0:
                continue
            self.lower[code] = ord(small)
            kind = LETTER if regex.match(r"\p{L}", small) else NUMBER if regex.match(r"\p{N}", small) else SIGN
            self.kinds[code] = BLANK if code in (9, 10, 11, 12, 13, 32) else kind
        self.values = mix(np.arange(1, ALPHABET + 2, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.keys = np.zeros(1 << LEXICON_BITS, dtype=np.uint64)
        self.counts = np.zeros(1 << LEXICON_BITS, dtype=np.int32)

    def group_tokens(self, group: str) -> int:
        """Tokens of one group, from the tokenizer's own model."""
        return len(self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, group.encode()))))

    def emitted(self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Token counts of groups, adding new ones to the lexicon."""
        slot = (keys >> np.uint64(64 - LEXICON_BITS)).astype(np.int64)
        out = self.counts[slot]
        new = np.flatnonzero(self.keys[slot] != keys)
        if len(new):
            fresh, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            text = codes.astype("<u4").tobytes().decode("utf-32-le")
            at = new[first]
            counts = np.array([self.group_tokens(text[a:b]) for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], dtype=np.int32)
            out[new] = counts[back]
            self.keys[slot[at]], self.counts[slot[at]] = 0, 0
            self.keys[slot[at]] = fresh
            held = self.keys[slot[at]] == fresh  # of several groups for one slot, one stays
            self.counts[slot[at][held]] = counts[held]
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        joined = "\n".join(texts) + "\n"
        codes = np.minimum(np.frombuffer(joined.encode("utf-32-le"), dtype="<u4"), ALPHABET)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        kinds = self.kinds[codes]
        foreign = np.zeros(len(texts), dtype=bool)
        foreign[np.searchsorted(bounds, np.flatnonzero(kinds == FOREIGN), "right") - 1] = True
        if any(s in joined for s in self.special):
            foreign |= np.array([any(s in t for s in self.special) for t in texts])
        kinds[kinds == FOREIGN] = BLANK
        codes = self.lower[codes]
        quote = np.flatnonzero(codes[:-1] == ord("'"))
        one = codes[quote + 1]
        two = codes[np.minimum(quote + 2, len(codes) - 1)]
        kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        kinds[quote[((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))]] = LONG
        starts = STARTS_GROUP.ravel()[kinds * np.uint8(6) + scan_states(kinds)]
        edges = np.flatnonzero(starts | (kinds == BLANK))
        opening = starts[edges]
        begin, end = edges[opening], np.append(edges[1:], len(codes))[opening]
        up, down = powers(len(codes))
        running = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(self.values[codes] * up[: len(codes)], out=running[1:])
        tokens = self.emitted(mix((running[end] - running[begin]) * down[begin]) | np.uint64(1), begin, end, codes)
        total = np.concatenate([[0], np.cumsum(tokens)])
        out = np.diff(total[np.searchsorted(begin, bounds)])
        for i in np.flatnonzero(foreign).tolist():
            out[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return out


def _counter(definition: str, max_chars: int = 2_000_000):
    def count(batches):
        counter = TokenCounter(definition)
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            counts, part, held = [], [], 0
            for text in texts:
                part.append(text)
                held += len(text)
                if held >= max_chars:
                    counts.append(counter.count(part))
                    part, held = [], 0
            if part:
                counts.append(counter.count(part))
            counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``docs``; NULL text counts as empty.

    ``tokenizer_file`` defines a lower-casing word tokenizer with merges inside
    words.  Special strings inside texts count as the one token they stand for.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    steps = json.loads(definition)
    split = steps["pre_tokenizer"].get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
    if split != PATTERN or "Lowercase" not in str(steps["normalizer"]):
        raise ValueError(f"{tokenizer_file} does not split and lower-case text the way this transducer does")
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_column).alias("text")
    )
    counts = rows.mapInArrow(_counter(definition), f"id {dict(docs.dtypes)[id_column]}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_column)
