import hashlib
import re

import pytest
from hypothesis import given, strategies as st

from conftest import data_dir
from triplake.llm import fill_in_middle as fim

# Texts made up for the tests; the last ones hold pieces of markers next to the cuts.
TEXTS = [None, "", "\n", "one line", "a\nb\nc", "ä\n\n€uro\n", "x\n" * 3000, "has <M> inside\nb", "<\nP>\n<S\n>", "a<\n<P\n>b"]


def by_definition(key, text):
    """The row as string slices give it."""
    text = text or ""
    h = [int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), output


def test_rows_follow_the_definition_and_come_back(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 8)] + [(3, "one line", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fim.rearrange(docs)
    back = fim.restore(made).collect()
    assert sorted((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in back) == \
        sorted((i, *by_definition(i, t)) for i, t, _ in rows)
    assert sorted((r.doc_id, r.text) for r in back) == sorted((i, t or "") for i, t, _ in rows)
    assert {r.form for r in back} == {"plain", "psm", "spm"}


def test_whole_documents(spark):
    found = {r.doc_id: r for r in fim.rearranged_documents(spark, data_dir("sf0.001")).collect()}
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()
    assert len(found) == len(docs)
    for d in docs:
        n, form, prefix, middle, output = by_definition(d.doc_id, d.text)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, d.text or "")]
        assert tuple(found[d.doc_id]) == (d.doc_id, n, form, prefix, middle, *digests)


def test_null_keys_empty_tables_and_shares(spark):
    docs = spark.createDataFrame([(None, "a\nb")] * 2 + [(i, "a\nb\nc") for i in range(400)], "doc_id long, text string")
    rows = fim.restore(fim.rearrange(docs, percent=30, suffix_first=0)).collect()
    assert rows[0] == rows[1] and rows[0].text == "a\nb"
    assert {r.form for r in rows} == {"plain", "psm"}
    assert 80 < sum(r.form == "psm" for r in rows) < 160
    assert fim.restore(fim.rearrange(docs.limit(0))).count() == 0


@given(st.text(alphabet="<PSM>\nä", max_size=30), st.integers(0, 30), st.integers(0, 30), st.sampled_from(["psm", "spm"]))
def test_any_cut_is_undone(text, first, second, form):
    data = text.encode()
    if not any(m in data for m in fim.Markers()):
        first, second = sorted((min(first, len(data)), min(second, len(data))))
        assert fim.restored(fim.rearranged(data, first, second, form), form) == data


@pytest.mark.parametrize("markers", [(b"<P>", b"<P>", b"<M>"), (b"", b"<S>", b"<M>"), (b"<P", b"<P>", b"<M>"),
                                     (b"<<P>", b"<S>", b"<M>")])
def test_ambiguous_markers_are_refused(markers):
    with pytest.raises(ValueError):
        fim.Markers(*markers).check()
