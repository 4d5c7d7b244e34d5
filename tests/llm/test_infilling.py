"""The fill-in-the-middle transformation against a plain version that matches units with a pattern."""

from __future__ import annotations

import hashlib
import re

import pytest

from ledgerkit.llm import infilling, queries

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def transformed(doc_id: int | None, text: str | None) -> tuple:
    """n, form, characters before and in the middle, and the output."""
    text = text or ""
    units, digest = UNIT.findall(text), sha(f"42:{'' if doc_id is None else doc_id}")
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts of all lengths modulo eight, with NULL, blanks, markers, wide characters and repeated rows."""
    odd = [None, "", " ", "  \n", "a", " a", "a ", "\x08\x0e\x1f!\x7f \x80", "é è ê", "🙂🙂 🙂\t\r\n", "has <P> inside", "<S", "<M>",
           "漢字 " * 999, "x" * 70_000]
    odd += [("ab cde  f\tghijklmno " * 9)[:n] for n in range(40)]
    rows = [(i + 100 * k, t, 1) for k in range(6) for i, t in enumerate(odd)] + [(7, "same row", 1)] * 2 + [(None, "no id at all", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long")


def test_every_row_equals_the_plain_version(texts):
    found = infilling.fill_in_middle(texts)
    found = found.withColumn("restored", infilling.restored("output", "form")).collect()
    given = texts.collect()
    order = lambda row: (row[0] is None, row[0] or 0, row[-1] or "")
    expected = sorted([(r.doc_id, *transformed(r.doc_id, r.text), r.text or "") for r in given], key=order)
    assert sorted(map(tuple, found), key=order) == expected
    assert {r.form for r in found} == {"plain", "spm", "psm"}


def test_an_empty_table_gives_no_rows(texts):
    assert infilling.fill_in_middle(texts.limit(0)).isEmpty()


def test_digests_of_all_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in queries.table(spark, odd_dir, "documents").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in queries.infilling_texts(spark, odd_dir).collect()}
    assert found == {i: (*(t := transformed(i, text))[:4], sha(t[4]), sha(text or "")) for i, text in texts.items()}
