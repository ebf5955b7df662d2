"""The corpus pipeline's stages together."""

from corpus_pipeline import keep_one_of_near_copies, remove_repeated_lines
from tests.llm.cases import frame, words


def test_one_of_each_group_of_copies_stays(spark):
    # made-up documents with a short title and a short last line
    texts = [f"Title {s}\n\n{' '.join(words(s, 40))}\nThe end {s}" for s in (1, 2)]
    docs = frame(spark, {k: texts[k % 2] for k in range(6)})
    left = remove_repeated_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in keep_one_of_near_copies(spark, left, "").collect()} == dict(enumerate(texts))
