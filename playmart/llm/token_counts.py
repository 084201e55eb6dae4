"""Token counts of texts under a byte-level BPE tokenizer.

Most pre-tokens are vocabulary strings that the tokenizer encodes as one token.
Which ones do is proven once, by encoding every string of the vocabulary, so
those pre-tokens are counted by look-up. Only the rest is merged, once for each
different pre-token that a Python worker meets.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.text_arrays import slices
from playmart.session import use_small_batches

# How a byte-level tokenizer with its own pattern cuts text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Counts of merged pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 500_000


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """The vocabulary's strings that are one pre-token and encode alone as one token, each with count 1."""
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    one = regex.compile(PRE_TOKEN)
    strings = [s for s in strings if s and "�" not in s and one.fullmatch(s) and len(one.findall(s)) == 1]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return {s: 1 for s, e in zip(strings, encoded) if len(e) == 1}


class TokenCounter:
    """Counts as the tokenizers library gives them, without added special tokens."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        before = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or before.get("type") != "ByteLevel" or not before["use_regex"] or before["add_prefix_space"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer or prefix space are supported")
        parts["truncation"] = parts["padding"] = None
        self.tokenizer = Tokenizer.from_str(json.dumps(parts))
        special = [regex.escape(t["content"]) for t in parts["added_tokens"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        self.whole = whole_tokens(self.tokenizer)
        self.known = dict(self.whole)

    def count(self, texts: Iterable[str]) -> list[int]:
        found, extra = [], []
        for text in texts:
            # A special string inside a text is one token and splits what surrounds it.
            parts = self.special.split(text) if self.special and self.special.search(text) else [text]
            extra.append(len(parts) - 1)
            found.append([t for p in parts for t in self.pre_tokens(p)] if len(parts) > 1 else self.pre_tokens(text))
        if len(self.known) > len(self.whole) + REMEMBERED:
            self.known = dict(self.whole)
        rest = list(set().union(*found) - self.known.keys())
        for token, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[token] = len(encoded)
        return [n + sum(map(self.known.__getitem__, tokens)) for n, tokens in zip(extra, found)]


_counters: dict[str, TokenCounter] = {}


def _count_with(definition: Broadcast):
    def count(texts: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if definition.value not in _counters:  # a worker serves many tasks
            _counters.clear()
            _counters[definition.value] = TokenCounter(definition.value)
        counts = []
        for a, b in slices(texts):
            counts += _counters[definition.value].count(t or "" for t in texts.slice(a, b - a).to_pylist())
        return pa.array(counts, pa.int64())

    return F.arrow_udf(count, "bigint")


def token_count(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """Column with the number of tokens of a text; 0 for a null or empty one.

    `tokenizer_file` is a byte-level BPE tokenizer of the tokenizers library
    (.json), read here and sent to the tasks. Strings of its special tokens
    count as those tokens, which is the library's default.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    use_small_batches(docs.sparkSession)
    return _count_with(docs.sparkSession.sparkContext.broadcast(definition))(F.col(text))
