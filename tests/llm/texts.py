"""Made-up documents for the operator tests: copies, near copies, odd and empty texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, shard string, key long, places string"


def words(seed: int, count: int, kinds: int = 400) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abdegiklmnorstu") for _ in range(2 + k % 5)) for k in (draw.randrange(kinds) for _ in range(count))]


def documents() -> list[tuple]:
    """Rows of ``SCHEMA``; the last columns have names that operators use themselves."""
    passage = words(99, 60)
    texts = [" ".join(words(i, 120)) for i in range(30)]
    texts += [texts[0], texts[0], texts[1] + "\n", " ".join([*words(1, 119), "changed"])]
    texts += [" ".join([*words(40 + i, 50), *passage, *words(60 + i, 30)]) for i in range(4)]
    texts += [None, None, "", " \n\t ", "one", "Ünïcode Ωmega ＡＢＣ 漢字 don't <|endoftext|> 's", "x " * 300, "\n".join(["same line here"] * 40)]
    texts.append(" ".join(words(5, 30_000)))
    rows = [(i, text, "en", f"host{i % 3}", None, "clash", "clash", 7, "clash") for i, text in enumerate(texts)]
    rows[3] = (3, texts[3], None, None, None, None, None, None, None)
    return [*rows, rows[2], (None, texts[4], None, None, None, None, None, None, None)]
