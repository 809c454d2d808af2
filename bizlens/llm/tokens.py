"""Token ids of texts from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

# Entries a worker keeps in its memo of encoded words (about 200 bytes each).
MEMO_WORDS = 400_000

WORD_VOCABULARY = "word_bpe_49k.json"

# A word of Latin letters that have a single code point in either case, then ASCII signs.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!-/:-@\[-`{-~]*)")


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer's JSON file, by default the word vocabulary in ``$TOKENIZER_DIR``.

    It is read on the driver and travels to the tasks with their code: its
    size is that of one vocabulary, whatever the corpus.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer) -> bool:
    """Whether a text's tokens are those of its space-separated words, one after another."""
    def ids(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    apart = ids("one") + ids("two,") + ids("3")
    return ids("one two, 3") == apart and ids(" one\n\ntwo,\t3 ") == apart


def letter_forms(tokenizer) -> dict[int, str] | None:
    """The form in which each letter of plain words reaches the merges.

    None if the vocabulary treats such words otherwise than letter by letter, or
    the signs after them not apart. Every letter is tried inside a word.
    """
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return None
    letters = [chr(code) for code in range(0x180) if PLAIN_WORD.fullmatch(chr(code)) and chr(code).isalpha()]
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    forms = {ord(c): "".join(part for part, _ in split(tokenizer.normalizer.normalize_str(c))) for c in letters}
    words = [f"No{c}{c}n" for c in letters]
    signs = tokenizer.encode("%%.", add_special_tokens=False).ids
    found = tokenizer.encode_batch_fast([f"{word}%%." for word in words], add_special_tokens=False)
    merged = [[token.id for token in tokenizer.model.tokenize(word.translate(forms))] for word in words]
    return forms if all(e.ids == ids + signs for e, ids in zip(found, merged)) else None


class WordMemo:
    """Maps the words (UTF-8) of texts to values made from their token ids.

    A vocabulary that drops white space encodes each word on its own, so the
    library encodes every new word once and the memo serves the rest. Words of
    Latin letters go straight to the merges, without case and the signs after
    them if the vocabulary treats those apart. ``start`` holds values known
    beforehand.
    """

    def __init__(self, vocabulary: str, start: dict | None = None):
        self.start = start or {}
        self.memo = dict(self.start)
        self.tokenizer = load_tokenizer(vocabulary)
        self.by_word = drops_white_space(self.tokenizer)
        self.forms = letter_forms(self.tokenizer) if self.by_word else None

    def value(self, ids: list[int]):
        raise NotImplementedError

    def values_of(self, text: str | None) -> Iterator:
        """The values of a text's words in order; of the whole text if the vocabulary keeps white space."""
        if not self.by_word:
            return iter([self.value(self.tokenizer.encode(text or "", add_special_tokens=False).ids)])
        words = (text or "").encode().split()
        new = set(words).difference(self.memo)
        if new and len(self.memo) + len(new) > MEMO_WORDS:
            self.memo = dict(self.start)
            new = set(words).difference(self.memo)
        if new:
            self.learn(new)
        return map(self.memo.__getitem__, words)

    def learn(self, new: set[bytes]) -> None:
        memo, others, merges = self.memo, [], self.tokenizer.model
        for word in new:
            text = word.decode()
            plain = PLAIN_WORD.fullmatch(text) if self.forms else None
            if not plain:
                others.append(text)
                continue
            value = self.value([token.id for token in merges.tokenize(plain[1].translate(self.forms))])
            if plain[2]:
                signs = plain[2].encode()
                if signs not in memo:
                    memo[signs] = self.value(self.tokenizer.encode(plain[2], add_special_tokens=False).ids)
                value = value + memo[signs]
            memo[word] = value
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        memo.update((text.encode(), self.value(e.ids)) for text, e in zip(others, encoded))


class TextEncoder(WordMemo):
    """Encodes whole texts to ids as little-endian 32-bit integers."""

    def value(self, ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        return b"".join(self.values_of(text))


@lru_cache(1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """One encoder for all tasks that a worker process runs, so that a word is learnt once a worker, not once a task."""
    return TextEncoder(vocabulary)
