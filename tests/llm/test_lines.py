"""Line removal against a plain count over all documents.  All texts are made up."""

import pytest

from buzzlens.llm.lines import remove_repeated_lines

SCHEMA = "doc_id long, text string, line string, key string, n long"
FOOTER = "Subscribe to our newsletter"
TEXTS = [
    f"first story\n  {FOOTER.upper()}\t\nits end", f"{FOOTER}\n{FOOTER}", None, "", "\n\n", "short\nshort",
    f"ÉCOLE publique {FOOTER}\n" * 3, f"école publique {FOOTER}", f"École Publique {FOOTER}",
    "a long line without a twin\r", f"\x0b{FOOTER}\f", "no-break space ", "no-break space",
    "x" * 50000, "\n".join(f"row {i % 7} of a long table" for i in range(3000)), "row 3 of a long table",
]


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


def plain(rows, least=2, keep_first=True):
    holders = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    found = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)] - {None}) < least
                or keep_first and i == min(holders[key(x)] - {None})]
        found.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


@pytest.mark.parametrize("options", [{}, {"min_documents": 3}, {"keep_first": False}])
def test_lines_that_documents_share_go(spark, options):
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[1], (0, FOOTER, "x", "y", 1), (None, f"{FOOTER}\nnobody else has this", "x", "y", 1)]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(
        rows, options.get("min_documents", 2), options.get("keep_first", True))


def test_no_documents(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
