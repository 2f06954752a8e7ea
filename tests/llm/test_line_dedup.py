"""Repeated passages against a line-by-line search through all documents."""

from __future__ import annotations

import random

import pyarrow as pa

from popflow.llm import line_dedup
from popflow.llm.text import text_blocks
from tests.llm.rows import PROSE, documents, odd_documents


def expected(rows: list[tuple[int, str]]) -> dict[int, str]:
    """Texts without the lines of windows that came before."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line]
        covered = set()
        size = min(3, len(full))
        for at in range(len(full) - size + 1 if full else 0):
            window = tuple(lines[i] for i in full[at : at + size])
            if window in seen:
                covered.update(full[at : at + size])
            seen.add(window)
        out[doc] = "\n".join(line for i, line in enumerate(lines) if i not in covered)
    return out


def test_same_texts_as_a_search_in_order(spark):
    rng = random.Random(6)
    rows = [(i, "\n".join(f"line {rng.randrange(12)}" * (rng.random() > 0.1) for _ in range(rng.randrange(1, 15)))) for i in range(300)]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    want = expected(rows)
    assert {i: t.split() for i, t in found.items()} == {i: t.split() for i, t in want.items()}


def test_passages_inside_long_lines(spark):
    passage = "The river ran low that whole summer. Nobody came up the long road. The miller counted all his sacks."
    rows = [
        (1, f"Here is how the story began. {passage} After that it rained for days."),
        (2, f"Somebody told it in another way. {passage} Then the winter came early.\nThe end of it."),
        (3, f"A third one tells it at the end. {passage}\nThe last line stays as it is."),
        (4, "Are you there? Yes. No. Well. So we went on together."),
        (5, "Did they come? Yes. No. Well. Then all of them left."),
    ]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    assert found[2] == "Somebody told it in another way. Then the winter came early.\nThe end of it."
    assert found[3] == "A third one tells it at the end.\nThe last line stays as it is."
    assert all(found[i] == text for i, text in rows if i in (1, 4, 5))


def test_lines_are_cut_alike_wherever_they_stand():
    line = "Yes. It rained for three days. Then the mill stood still."
    alone, beside = (line_dedup._find_lines(*next(text_blocks(pa.array(texts)))[2:]) for texts in ([line], ["So. No.", " " + line, f"So. No\n{line}", line]))
    assert len(alone.hash) == 3
    for text in (2, 3):
        assert beside.hash[beside.first[text] : beside.first[text + 1]][-3:].tolist() == alone.hash.tolist()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = line_dedup.drop_repeated_lines(docs.withColumn("n_lines", docs.doc_id))
    assert found.columns == docs.columns + ["n_lines", "n_removed"]
    rows = found.collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count() and by_id[1].text == PROSE and by_id[4].text is None
    assert by_id[7].text == "again and again" and by_id[7].n_removed == 39_999 and by_id[8].text == "a repeated row"
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0
