"""Made-up documents with nulls, empty and long texts, copies, near copies and clashing columns."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, component long"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgho") for _ in range(draw.randint(2, 9))) for _ in range(n)]


def documents() -> dict[int, str | None]:
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [None, "", " \n\t ", "one", "two words", " ".join(base), " ".join(base), " ".join(near), " ".join(base[20:]), "\n".join([" ".join(words(2, 30))] * 3)]
    texts += ["a" * 700, "é😀 " * 80, " ".join(words(3, 4000)), "\n".join(" ".join(words(s, 12)) for s in (4, 5, 6, 4)), "Same Line here is Long enough\nnext\nsame line here is long enough"]
    texts += [" ".join(words(100 + s, 40)) for s in range(15)]
    return dict(enumerate(texts))


def frame(spark, texts: dict[int, str | None] | None = None):
    """The documents, in an order that is not that of their ids, with columns that clash with computed ones."""
    texts = documents() if texts is None else texts
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), False, 7) for i, t in reversed(texts.items())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
